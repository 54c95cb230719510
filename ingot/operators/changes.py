"""Change data feeds: rows whose `change_type` is insert, delete, update_preimage or update_postimage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, inline, lag, lit, struct, when


def is_insert_or_postimage() -> Column:
    """Return whether a change record holds a row's new state. Deletes and preimages hold its previous state."""
    return col("change_type").isin("insert", "update_postimage")


def _to_change_rows(
    image_pairs: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Convert `_before` and `_after` structs into change rows. A null struct means the row is absent."""
    before, after = col("_before"), col("_after")

    def build_change(change_type: str, image: Column) -> Column:
        return struct(lit(change_type).alias("change_type"), image.alias("_image"))

    changes = (
        when(before.isNull(), array(build_change("insert", after)))
        .when(after.isNull(), array(build_change("delete", before)))
        .when(
            before != after,
            array(
                build_change("update_preimage", before),
                build_change("update_postimage", after),
            ),
        )
    )
    return image_pairs.select(*passthrough_cols, inline(changes)).select(
        "change_type", *passthrough_cols, "_image.*"
    )


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the change feed between two snapshots. Keys must be unique and non-null."""
    values = struct(*(name for name in new.columns if name not in keys))
    before = old.select(*keys, values.alias("_before"))
    after = new.select(*keys, values.alias("_after"))
    return _to_change_rows(before.join(after, list(keys), "full"), keys)


def version_changes(
    history: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Derive all inserts and updates in a single pass. `history` must have at most one row per key and `version`."""
    version_window = Window.partitionBy(*keys).orderBy("version")
    images = history.select("version", *keys, struct(*value_cols).alias("_after"))
    return _to_change_rows(
        images.withColumn("_before", lag("_after").over(version_window)),
        ["version", *keys],
    )
