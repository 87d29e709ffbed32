"""Individual pipeline steps exposed as standalone jobs, for inspecting intermediate results on the full dataset."""
