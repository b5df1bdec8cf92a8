"""DataFrame and column helpers shared by several operators. All of them execute in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from footfall.operators.lookup import fits_broadcast, estimate_row_bytes, with_join_hint
from footfall.storage.scratch import checkpoint_with_metrics

# Conservative size estimate for one element of an array of numbers or small structs.
_ELEMENT_BYTES = 80
# An id bitmap has 2^27 bits, so it is at most 2^21 rows of two numbers, or 64 MB in a join.
_BITMAP_BITS = 27


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimizer may inline a plain column into a lambda, which then recomputes it for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and hint a broadcast join if it fits the size limit, or a shuffle join otherwise."""
    return with_join_hint(*_materialize_with_size(df))


def join_sparse(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join a wide ``df`` to a ``lookup_df`` that matches only some of its rows. The first join key must be an id.

    ``how`` is ``inner``, ``left`` or ``left_anti``. If ``lookup_df`` fits the broadcast limit, no rows are shuffled.
    Otherwise, only the rows that pass :func:`prefilter_by_ids` are shuffled; the rest stay in their input partitions.
    """
    lookup_df, size_bytes = _materialize_with_size(lookup_df)
    if fits_broadcast(df.sparkSession, size_bytes):
        return df.join(F.broadcast(lookup_df), keys, how)
    joined = prefilter_by_ids(df, lookup_df, keys[0]).join(
        lookup_df.hint("merge"), keys, how
    )
    if how == "inner":
        return joined
    return joined.unionByName(
        _join_bitmap(df, lookup_df, keys[0], "left_anti"), allowMissingColumns=True
    )


def prefilter_by_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Keep the rows of ``df`` whose ``key`` may be in ``ids``, without shuffling them.

    The ids are stored in a bounded-size bitmap, which has no false negatives. It is exact for ids
    from 0 to 2^27; beyond that, the false positive rate grows as the bitmap fills up.
    """
    return _join_bitmap(df, ids, key, "left_semi")


def _join_bitmap(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    long_id = F.coalesce(F.col(key).try_cast("long"), F.xxhash64(key))
    # Preserve locality for nearby ids while scattering ids that differ only in their high bits.
    position = long_id.bitwiseXOR(
        F.xxhash64(F.shiftright(long_id, _BITMAP_BITS))
    ).bitwiseAND(2**_BITMAP_BITS - 1)
    word = F.shiftright(position, 6)
    bit = position.bitwiseAND(63).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = ids.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_marks"))
    return df.join(
        F.broadcast(bitmap),
        (word == F.col("_word")) & (F.bit_get("_marks", bit) == 1),
        how,
    )


def _materialize_with_size(df: DataFrame) -> tuple[DataFrame, int | None]:
    row_bytes = estimate_row_bytes(df)
    for column in df.schema:
        if isinstance(column.dataType, ArrayType):
            row_bytes += _ELEMENT_BYTES * F.coalesce(
                F.array_size(column.name), F.lit(0)
            ).cast("long")
    checkpointed, metrics = checkpoint_with_metrics(df, size=F.sum(row_bytes))
    return checkpointed, metrics["size"]


def nest_row(df: DataFrame) -> DataFrame:
    """Nest all columns in a single ``row`` struct to avoid name collisions with temporary columns."""
    return df.select(F.struct("*").alias("row"))


def unnest_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Undo :func:`nest_row`. Where ``text`` is not null, replace the text with it and update ``n_chars``."""
    df = df.select("row", text.alias("revised"))
    overrides = {"text": F.col("revised"), "n_chars": F.length("revised")}

    def build_column(name: str) -> Column:
        original = F.col("row")[name]
        return (
            F.coalesce(overrides[name], original) if name in overrides else original
        ).alias(name)

    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names and row_schema[
        "n_chars"
    ].dataType.typeName() not in ("integer", "long"):
        del overrides["n_chars"]
    return df.select(*map(build_column, row_schema.names))


def deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Deduplicate rows with a non-null ``key``, keeping the one with the greatest ``order_by`` (nulls rank lowest).

    Only the keys are shuffled to detect duplicates. Full rows are shuffled only for duplicate keys.
    """
    counts = df.groupBy(F.col(key).alias("key")).count()
    duplicate_keys, metrics = checkpoint_with_metrics(
        counts.filter("count > 1 AND key IS NOT NULL").select("key"), keys=F.count("*")
    )
    if not metrics["keys"]:
        return df
    duplicate_keys = with_join_hint(duplicate_keys, 24 * metrics["keys"])
    same_key = F.col("row")[key] == F.col("key")
    sort_key = F.struct(
        F.col("row")[order_by].alias("first"), F.to_json("row").alias("then")
    )
    deduplicated = (
        nest_row(df)
        .join(duplicate_keys, same_key, "left_semi")
        .groupBy(F.col("row")[key])
        .agg(F.max_by("row", sort_key).alias("row"))
    )
    return (
        nest_row(df)
        .join(duplicate_keys, same_key, "left_anti")
        .union(deduplicated.select("row"))
        .select("row.*")
    )
