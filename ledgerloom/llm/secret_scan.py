"""Secret scanning with corpus-wide ownership frequency.

Patterns find candidate values. A value that many repositories or owners hold is
a copied example, even if all copies are one owner's; one with few holders looks
like a live credential, even if it leaked to another owner. The frequencies also
decide on loose candidates, which no pattern names: they count as secrets only
where few hold them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.stored import documents, stored, whole_id, with_null_ids

#: Named kinds in their order, with the least length that counts and the group that holds the value.
KINDS = ("assign", "access", "hex", "owned")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: A loose candidate: one long run that mixes upper case, lower case and digits.
LOOSE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[a-z+/_=-]*[A-Z0-9])[A-Za-z0-9+/_=-]{24,}")

MIN_ASSIGNED = 12
MIN_ACCESS = 18
#: From so many distinct repositories or owners on, a value counts as a copied example.
EXAMPLE_REPOSITORIES = 10
EXAMPLE_OWNERS = 5

SPAN = "struct<kind:int,begin:int,finish:int,digest:long>"


def digest(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "big", signed=True)


def candidates(text: str) -> list[tuple[int, int, int, int]]:
    """(kind, start, end, hash of the value) of every candidate, in code points, by start and kind."""
    found = [(0, *m.span(), digest(m[2])) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(1, *m.span(), digest(m[0])) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [(2, *m.span(), digest(m[0])) for m in HEX.finditer(text)]
    named = [(s, e) for _, s, e, _ in found]
    for m in LOOSE.finditer(text):
        mixed = re.search("[A-Z]", m[0]) and re.search("[a-z]", m[0]) and re.search("[0-9]", m[0])
        if mixed and not any(s < m.end() and m.start() < e for s, e in named):
            found.append((3, *m.span(), digest(m[0])))
    return sorted(found, key=lambda f: (f[1], f[0]))


def find_candidates(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """One narrow row per document, without its text: row, doc_id, repository, owner, spans."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = [[dict(zip(("kind", "begin", "finish", "digest"), c)) for c in candidates(t)] for t in frame.pop("text")]
            yield frame.assign(spans=spans)

    narrow = docs.select(
        whole_id(), repository.cast("string").alias("repository"), owner.cast("string").alias("owner"), F.coalesce("text", F.lit("")).alias("text")
    )
    found = with_null_ids(narrow.mapInPandas(run, f"doc_id long, repository string, owner string, spans array<{SPAN}>"))
    return found.select(F.monotonically_increasing_id().alias("row"), "*")


def ownership(found: DataFrame) -> DataFrame:
    """Per candidate hash: how many distinct repositories and owners hold it (a null counts as one).

    Repositories of the same name under two owners are two.
    """
    held = found.select(F.explode("spans.digest").alias("digest"), F.coalesce("repository", F.lit("")).alias("repository"), F.coalesce("owner", F.lit("")).alias("owner"))
    by_owner = held.distinct().groupBy("digest", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("digest").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))


def scan(docs: DataFrame, repository: Column | None = None, owner: Column | None = None) -> DataFrame:
    """Every document's secrets.

    ``repository`` and ``owner`` say where a document comes from; by default the
    document itself and its ``source``. A null text holds nothing. Repeated rows
    each keep their own result. Columns: ``doc_id``; ``n_assign``, ``n_access``,
    ``n_hex``; ``base_sha256``, a hash of the pattern spans; ``spans``, these and
    the loose ones with few holders as ``kind:start:end``; ``live_spans`` and
    ``example_spans``, those with few holders and those with many.
    """
    found = stored(
        find_candidates(docs, F.col("doc_id") if repository is None else repository, F.col("source") if owner is None else owner), "secret-candidates"
    )
    few = (F.col("repositories") < EXAMPLE_REPOSITORIES) & (F.col("owners") < EXAMPLE_OWNERS)
    each = found.where(F.size("spans") > 0).select("row", F.explode("spans").alias("s")).select("row", "s.*")
    judged = each.join(ownership(found), "digest").select("row", F.struct("begin", "kind", "finish", few.alias("live")).alias("s"))
    by_row = judged.groupBy("row").agg(F.sort_array(F.collect_list("s")).alias("judged"))
    names = F.array(*map(F.lit, KINDS))

    def text_of(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["begin"], s["finish"])), ",")

    rows = found.select("row", "doc_id").join(by_row, "row", "left")
    judged_spans = F.coalesce("judged", F.array().cast("array<struct<begin:int,kind:int,finish:int,live:boolean>>"))
    rows = rows.select("doc_id", judged_spans.alias("judged"))
    named = F.filter("judged", lambda s: s["kind"] < 3)

    def count(kind: int) -> Column:
        return F.size(F.filter("judged", lambda s: s["kind"] == kind)).cast("long")

    return rows.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(text_of(named), 256).alias("base_sha256"),
        text_of(F.filter("judged", lambda s: (s["kind"] < 3) | s["live"])).alias("spans"),
        text_of(F.filter("judged", lambda s: s["live"])).alias("live_spans"),
        text_of(F.filter("judged", lambda s: ~s["live"])).alias("example_spans"),
    )


def secrets_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document; its source stands for the owner, the document for the repository."""
    return scan(documents(spark, data_dir))
