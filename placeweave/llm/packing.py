"""Pack tokenized documents into as few training sequences as possible, splitting only those that are too long.

The whole table is treated as a single bin packing problem. Spark counts the pieces of each length, the plan is built
from that histogram, and each piece is assigned to a sequence by its rank among pieces of the same length.
"""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.evaluation import apply_arrow_udf
from placeweave.llm.expressions import let
from placeweave.llm.packing_plan import Placement, plan_packing
from placeweave.llm.records import unwrap_records
from placeweave.llm.token_ids import pack_ids, split_text_batches
from placeweave.llm.word_tokens import BatchTokenizer
from placeweave.skew import with_index_in_group

_PLAN_SCHEMA = pa.schema(
    (name, pa.bool_() if name == "fixed" else pa.int64()) for name in Placement._fields
)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str | Path,
    max_tokens: int,
    eos_token_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, and split the result into pieces every ``max_tokens`` tokens.

    Returns the id, the zero-based ``piece`` index, its ``start`` offset in the document, ``length`` and the packed
    ``ids``. Null or empty text yields one piece containing only the EOS token. Duplicate rows and rows with a null id
    are processed like any other. ``tokenizer_file`` is a ``tokenizers`` JSON file on the submitting machine.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    ids = _token_ids(F.col(text_column), Path(tokenizer_file).read_text("utf-8"))
    tokenized = documents.select(
        id_column, F.concat(ids, F.lit(pack_ids([eos_token_id]))).alias("ids")
    )

    def split_into_pieces(packed_ids: Column) -> Column:
        starts = F.sequence(F.lit(1), F.octet_length(packed_ids), F.lit(4 * max_tokens))
        return F.transform(
            starts, lambda start: F.substr(packed_ids, start, F.lit(4 * max_tokens))
        )

    pieces = tokenized.select(
        id_column,
        F.posexplode(let(F.col("ids"), split_into_pieces)).alias("piece", "ids"),
    )
    start = F.col("piece").cast("long") * max_tokens
    length = F.expr("octet_length(ids) DIV 4")
    return pieces.select(
        id_column, "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, length_column: str = "length"
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (both contiguous from 0) and ``fixed`` (packed by dominance reduction).

    Every row gets its own slot, including duplicates. Pieces of equal length are assigned in table order. Raises
    ``ValueError`` if a length is null or not between 1 and ``capacity``. The driver collects at most ``capacity``
    counts and broadcasts a plan with a few rows per length.
    """
    length = F.col(length_column)
    valid_length = (
        F.when(length.between(1, capacity), length)
        .otherwise(0)
        .cast("long")
        .alias("length")
    )
    records = pieces.select(
        F.struct("*").alias("record"),
        valid_length,
        F.monotonically_increasing_id().alias("at"),
    )
    ranked = with_index_in_group(records, ["length"], "rank", order_by=["at"])
    histogram = dict(ranked.groupBy("length").count().collect())
    if 0 in histogram:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    placements = [
        placement._asdict() for placement in plan_packing(histogram, capacity)
    ]
    plan = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(placements, _PLAN_SCHEMA)
    )
    assigned = ranked.join(F.broadcast(plan), "length").where(
        "rank >= first_rank AND rank < first_rank + pieces"
    )
    output_columns = {
        "sequence_id": F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        "offset": F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
        "fixed": F.col("fixed"),
    }
    return unwrap_records(assigned, output_columns)


def assemble_sequences(
    packed_pieces: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per ``sequence_id`` with its packed ``ids``, ``n_tokens`` and ``pieces`` (for attention masks)."""
    members = F.sort_array(
        F.collect_list(F.struct("offset", "length", id_column, "piece", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        members.alias("members"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "members.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    pieces = F.transform("members", lambda member: member.dropFields("ids"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), "n_tokens", pieces.alias("pieces")
    )


def _token_ids(text: Column, tokenizer_json: str) -> Column:
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            BatchTokenizer(tokenizer_json).encode, split_text_batches(batches)
        )

    return apply_arrow_udf(tokenize, "binary", text)
