"""Token counts kept current by signed changes.

A batch of changes is reduced to what it adds to each (source, lang, tokenizer): an
inserted document adds its tokens, a deleted one takes them away, a revised count adds
the difference. Totals are the sum of all batches, so no document is ever read again. A
batch is stored under its id; storing it again, after a failure or by mistake, changes
nothing. Old batches can be folded into one stored total that names the batches it holds.
"""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.sources.versions import finished

KEYS = ["source", "lang", "tokenizer"]
SUMS = "source string, lang string, tokenizer string, docs long, tokens long"
FOLDS = "_folds"  # the folder of stored totals; Spark's readers skip names that begin with an underscore
HELD = "_batches"
RANKS = "byte_bpe_50k.tiktoken"
# How the vocabulary splits text before merging bytes; part of its definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_count(text: Column, ranks_file: str | None = None) -> Column:
    """Tokens of each text under a byte-pair vocabulary stored as ranks; null counts 0."""
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        ranks = f.read()
    made: list = []

    def count(column: pa.Array) -> pa.Array:
        import base64

        import tiktoken

        if not made:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
            made.append(tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={}))
        return pa.array([len(made[0].encode_ordinary(text or "")) for text in column.to_pylist()], pa.int64())

    return F.arrow_udf(count, "long").asNondeterministic()(text)


def commit(changes: DataFrame, store: str, batch_id: str) -> None:
    """Store a batch of (source, lang, tokenizer, change, tokens, tokens_before).

    ``change`` is insert, delete or revise; null token counts count 0, null keys are values.
    Any other change is an error, and so is a batch id with a slash. A batch id that is already stored is left as it is.
    """
    spark = changes.sparkSession
    if "/" in batch_id:
        raise ValueError(f"a batch id names a folder and cannot hold a slash: {batch_id}")
    if any(_batch(path) == batch_id for path in finished(spark, store)):
        return
    before, after = (F.coalesce(F.col(c), F.lit(0)) for c in ("tokens_before", "tokens"))
    sign = (F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).when(F.col("change") == "revise", 0)
            .otherwise(F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null"))))))
    added = F.when(F.col("change") == "revise", after - before).otherwise(after * sign)
    (changes.select(*KEYS, sign.alias("docs"), added.alias("tokens")).groupBy(*KEYS)
     .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
     .write.parquet(f"{store.rstrip('/')}/{batch_id}.{uuid.uuid4().hex}"))


def _batch(path: str) -> str:
    return path.rsplit("/", 1)[1].rsplit(".", 1)[0]


def _parts(spark: SparkSession, store: str) -> tuple[set[str], list[str]]:
    """The ids of all stored batches, and the folders that add up to the totals: the newest fold and the batches after it."""
    # Two writers may both have finished a batch; one copy counts.
    batches = {_batch(path): path for path in finished(spark, store)}
    folds = finished(spark, f"{store.rstrip('/')}/{FOLDS}")
    if not folds:
        return set(batches), list(batches.values())
    held = {r["batch"] for r in spark.read.parquet(f"{folds[-1]}/{HELD}").collect()}
    return set(batches), [folds[-1], *(path for batch, path in batches.items() if batch not in held)]


def _sums(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(SUMS).parquet(*folders).groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))


def fold(spark: SparkSession, store: str) -> None:
    """Add up all stored batches once, so that later totals read this sum and newer batches only.

    The ids of the batches it holds are written first; a fold counts once its sum is finished. Batches
    stay where they are, so committing one again still changes nothing.
    """
    batches, folders = _parts(spark, store)
    if len(folders) < 2:
        return
    # Names sort by the number of batches, so the fold that holds most is the newest.
    path = f"{store.rstrip('/')}/{FOLDS}/{len(batches):012d}.{uuid.uuid4().hex}"
    spark.createDataFrame([(b,) for b in sorted(batches)], "batch string").coalesce(1).write.parquet(f"{path}/{HELD}")
    _sums(spark, folders).write.mode("append").parquet(path)


def totals(spark: SparkSession, store: str) -> DataFrame:
    """(source, lang, tokenizer, docs, tokens) over all stored batches; groups without documents are left out."""
    folders = _parts(spark, store)[1]
    if not folders:
        return spark.createDataFrame([], SUMS)
    return _sums(spark, folders).where("docs <> 0 or tokens <> 0")
