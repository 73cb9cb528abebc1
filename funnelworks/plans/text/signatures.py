"""Character-frequency signatures of documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from funnelworks.session import register_pickle_by_value

register_pickle_by_value(__name__)


def _char_frequency_signature(text: str | None) -> str | None:
    if text is None:
        return None
    code_points, counts = np.unique(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), return_counts=True
    )
    return "".join(
        [
            f"{chr(code_point)}{count}"
            for code_point, count in zip(code_points.tolist(), counts.tolist())
        ]
    )


def char_signature(documents: DataFrame) -> DataFrame:
    """Encode each text as its sorted distinct code points, each followed by its count: 'banana' gives 'a3b1n2'.

    Characters are counted map-side in Arrow batches. Exploding to one row per character would multiply the
    row count by the text length and require a shuffle.
    """

    @arrow_udf("string")
    def signature_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_char_frequency_signature(text.as_py()) for text in texts], pa.string()
        )

    return documents.select("doc_id", signature_udf("text").alias("signature"))
