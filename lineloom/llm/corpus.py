"""Row conventions and helpers shared by all corpus operators.

A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty. IDs
may be duplicated or null; each row is still a separate document. Other columns are passed through,
unless a result column of the same name overwrites them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    xxhash64,
)

from lineloom.scaling.joins import Sized, lookup_join
from lineloom.scaling.ordered import running_total
from lineloom.scratch import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(name, lit(""))


def utf8_bytes(name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(name).cast("binary")


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD)).cast("long")


def to_keyed_records(
    df: DataFrame, id_column: str = "doc_id", /, **derived: Column
) -> DataFrame:
    """Convert each row to a unique ``key``, the ``derived`` columns and a ``record`` struct.

    Keys sort by ``id``, nulls last. Rows that share an ID are numbered by ``copy``, in an order
    that depends only on their content, so keys are deterministic across runs and retries. Nesting
    all input columns in ``record`` prevents name collisions with an operator's own columns.
    """
    records = df.select(
        col(id_column).cast("long").alias("id"),
        *(column.alias(name) for name, column in derived.items()),
        struct("*").alias("record"),
    )
    key = struct(col("id").isNull().alias("anonymous"), "id", "copy")
    return _number_duplicate_ids(records).select(key.alias("key"), *derived, "record")


def unwrap_records(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten ``record`` into top-level columns, followed by ``extra_columns``."""
    fields = [
        name
        for name in df.schema["record"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(col("record")[name].alias(name) for name in fields), *extra_columns
    )


def _number_duplicate_ids(records: DataFrame) -> DataFrame:
    """Number the rows of each ID from 1, sorting only rows with duplicate IDs."""
    duplicate_ids = Sized.of(
        records.groupBy("id").count().filter(col("count") > 1).select("id")
    )
    default_numbered = records.withColumn("copy", lit(1).cast("long"))
    if duplicate_ids.is_empty:
        return default_numbered
    sort_keys = {
        "_content": xxhash64(col("record").cast("string")),
        # The order of identical rows is irrelevant, but a tiebreaker spreads them across tasks.
        "_tie": monotonically_increasing_id(),
    }
    duplicates = lookup_join(
        records, duplicate_ids.for_join(), ["id"], "left_semi"
    ).withColumns(sort_keys)
    numbered = running_total(
        materialize(duplicates), ["id"], list(sort_keys), lit(1), "copy"
    )
    unique_records = lookup_join(
        default_numbered, duplicate_ids.for_join(), ["id"], "left_anti"
    )
    return unique_records.unionByName(numbered.drop(*sort_keys))
