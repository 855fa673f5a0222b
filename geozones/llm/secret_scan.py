"""Finds credentials and tells live-looking ones from examples by who else holds them.

Patterns propose candidates in every text. A hash of each candidate is then
counted over the whole corpus: how many repositories and how many owners hold
it. What many owners copy is an example from some manual; what one owner has
looks live. Only hashes are compared and returned, never the secrets.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geozones.llm.tables import written
from geozones.operators.lookups import lookup_join
from geozones.sources.tables import read_table

KINDS = ("assign", "access", "hex", "key")
CERTAIN = KINDS[:3]
# A candidate that more owners than this hold is an example.
MAX_OWNERS = 3

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}+")
#: Published prefixes of service keys, and the first line of a private key.
_KEY = re.compile(r"\b(?:gh[opsu]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|glpat-[A-Za-z0-9_-]{20}"
                  r"|AIza[A-Za-z0-9_-]{35})|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", re.ASCII)


def find_candidates(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, secret)`` by start, then kind as listed in ``KINDS``; places count code points."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    found += [("key", *m.span(), m[0]) for m in _KEY.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _scan(batches):
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("secret_hash", pa.string())]))
    for batch in batches:
        found = [[{"kind": k, "start": a, "end": b, "secret_hash": hashlib.sha256(s.encode("utf-8")).hexdigest()[:32]}
                  for k, a, b, s in find_candidates(text.as_py() or "")] for text in batch.column(3)]
        yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), pa.array(found, kind)],
                                         ["doc", "repository", "owner", "found"])


def secret_spans(docs: DataFrame, id_col: str = "doc_id", repository_col: str = "doc_id", owner_col: str = "source",
                 text_col: str = "text", max_owners: int = MAX_OWNERS) -> DataFrame:
    """``(id, spans)`` for every row: kind, start, end, hash, repositories, owners and whether it looks live.

    Null and empty texts have no spans. Rows without an owner count as one
    owner together. Service keys (kind ``key``) that many owners copy are left
    out; all other kinds are listed either way. Ids are expected to be unique.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(repository_col).cast("string").alias("repository"),
                       F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
                       F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    found = written(rows.mapInArrow(_scan, f"doc {kind}, repository string, owner string, "
                                           "found array<struct<kind:string,start:int,end:int,secret_hash:string>>"),
                    "secret-candidates")
    each = found.select("doc", "repository", "owner", F.explode("found").alias("s")).select("*", "s.*").drop("s")
    # Counted per owner first, so a secret that fills a third of the corpus is never gathered in one task.
    holders = each.groupBy("secret_hash", "owner", "repository").agg(F.lit(1).alias("one")) \
        .groupBy("secret_hash", "owner").agg(F.count("*").alias("repositories")) \
        .groupBy("secret_hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    judged = lookup_join(each, holders, ["secret_hash"], "doc").withColumn("live", F.col("owners") <= max_owners) \
        .where(F.col("live") | (F.col("kind") != "key"))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order")
    spans = judged.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct(
        "start", order, "kind", "end", "secret_hash", "repositories", "owners", "live"))).alias("spans"))
    return found.select("doc").join(spans, "doc", "left") \
        .withColumn("spans", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType))) \
        .withColumnRenamed("doc", id_col)


def documents_with_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its credentials of each certain kind, where they are and how many look live.

    Each document counts as a repository and its source as the owner.
    """
    found = secret_spans(read_table(spark, base_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    certain = F.filter("spans", lambda s: s["kind"].isin(*CERTAIN))
    return found.select(
        "doc_id",
        *[F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
          for kind in CERTAIN],
        F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
