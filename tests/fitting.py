"""Helpers to build training examples from arrays and count data passes during model fitting."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import xxhash64

from roadflow.models.blocks import ArrayBlocks, to_list_array


def make_keyed_examples(spark, values, labels):
    table = pa.table(
        {
            "id": range(len(labels)),
            "values": to_list_array(values),
            "label": labels * 1.0,
        }
    )
    features = array_to_vector("values")
    row_key = xxhash64("id")
    return spark.createDataFrame(table).withColumns(
        {"features": features, "row_key": row_key}
    )


def predict_probabilities(model, df):
    predictions_df = model.transform(df).orderBy("id")
    return np.array(predictions_df.select(vector_to_array("probability")).collect())[
        :, 0
    ]


def spy_on_data_passes():
    return patch.object(ArrayBlocks, "sum", autospec=True, side_effect=ArrayBlocks.sum)
