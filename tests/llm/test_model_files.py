"""Test that saving never overwrites a model and that loading rejects incomplete saves and wrong model types."""

import numpy as np
import pytest
from pyspark.sql.functions import raise_error

from starsift.llm.model_files import read_fields, write_model


def test_rejects_overwrite_and_model_type_mismatch(spark, tmp_path):
    path = str(tmp_path / "model")
    write_model(spark, path, "toy", {"weights": np.array([0.1, 2.0])})
    with pytest.raises(FileExistsError):
        write_model(spark, path, "toy", {"weights": []})
    with pytest.raises(ValueError, match="holds a toy model"):
        read_fields(spark, path, "serious")
    assert read_fields(spark, path, "toy") == {"weights": [0.1, 2.0]}


def test_interrupted_save_cannot_be_loaded(spark, tmp_path):
    path = str(tmp_path / "model")
    failing_df = spark.range(1).filter(raise_error("interrupted").cast("boolean"))
    with pytest.raises(Exception, match="interrupted"):
        write_model(spark, path, "toy", {}, first=spark.range(1), second=failing_df)
    with pytest.raises(FileNotFoundError):
        read_fields(spark, path, "toy")
