"""Feature encoding of item sets for MLlib."""

import math

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from stackquarry.functions.arrays import coalesce_to_empty, collect_sorted_set
from stackquarry.operators.joins import skew_join
from stackquarry.operators.ranking import with_prefix_sum
from stackquarry.runtime.workspace import checkpoint, store

SEED = 7
# MLlib holds one coefficient per item and class or cluster in driver memory.
MAX_ITEMS = 1_000_000
MIN_ROWS_PER_TASK = 1_000
MAX_ROWS_PER_TASK = 500_000
_ITEM_BUCKETS = 4_096


def build_item_index(rows: DataFrame) -> DataFrame:
    """Map each distinct ``item`` to a unique, contiguous, zero-based ``index``."""
    items = rows.select(explode("items").alias("item"), lit(1).alias("one")).distinct()
    indexed = with_prefix_sum(
        items, "one", "index", [], pmod(xxhash64("item"), lit(_ITEM_BUCKETS)), ["item"]
    )
    return store(indexed.select("item", col("index").cast("int")))


def with_features(
    rows: DataFrame, key: str, items: DataFrame, unit_length: bool = False
) -> DataFrame:
    """Add a sparse ``features`` vector of the indexed items, either binary or L2-normalized. ``key`` must be unique."""
    if (n_items := items.count()) > MAX_ITEMS:
        raise ValueError(
            f"Expected at most {MAX_ITEMS:,} items; the models in open_vocabulary take any number."
        )
    indexed = skew_join(rows.select(key, explode("items").alias("item")), items, "item")
    indices = coalesce_to_empty("_indices")
    value = size(indices) ** -0.5 if unit_length else lit(1.0)
    # Spark has no SQL function to build a sparse vector, but it can parse one from the JSON of its four fields.
    fields = lit(0), lit(max(n_items, 1)), indices, array_repeat(value, size(indices))
    udt_struct = struct(
        *(
            field.alias(name)
            for field, name in zip(fields, VectorUDT.sqlType().names, strict=True)
        )
    )
    rows = rows.join(
        indexed.groupBy(key).agg(collect_sorted_set("index").alias("_indices")),
        key,
        "left",
    )
    return rows.withColumn(
        "features", from_json(to_json(array(udt_struct)), ArrayType(VectorUDT()))[0]
    ).drop("_indices")


def thermometer_encode(name: str, level: Column) -> Column:
    """Encode a small count as items ``name>=0`` to ``name>=level``, so a linear model can fit nonlinear effects."""
    thresholds = sequence(lit(0), level.cast("int"))
    return transform(
        thresholds, lambda threshold: concat(lit(f"{name}>="), threshold.cast("string"))
    )


def repartition_deterministically(rows: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Partition and sort using only the unique ``key`` and the row count, so that seeded sampling is reproducible.

    Every training iteration launches one task per partition, so small inputs get few partitions.
    """
    n_partitions = max(
        math.ceil(math.sqrt(n_rows / MIN_ROWS_PER_TASK)), n_rows // MAX_ROWS_PER_TASK
    )
    return checkpoint(rows.repartition(n_partitions, key).sortWithinPartitions(key))
