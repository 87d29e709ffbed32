"""Generic DataFrame operators. None depends on the review schema or requires a group to fit in a single task."""
