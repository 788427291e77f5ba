"""Credentials in documents, judged by who else has them.

Patterns give the candidates of each text with their exact positions. Each
candidate's value is hashed and counted over the whole corpus by distinct
repositories and distinct owners. A value that mostly lies in one owner's repositories
belongs to that owner, and is live if it looks random; one that is spread over owners
is a copied example. That is a share, so it means the same in a corpus of any size.
Every candidate is reported; copied ones are marked.

Only column expressions, joins and aggregations are used. Positions come from
running sums over the pieces between matches, so a text with very many matches
costs time in proportion.

Defined results: a null or empty text has no spans; repeated rows each get their
own result; null owners count as one owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.llm.storage import fresh_key, write_once

ASSIGN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# kind: pattern, group that holds the secret, its least length
KINDS = {
    "assign": (ASSIGN, 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "service": (r"(?:gh[pousr]_|sk_live_|sk-|xox[abps]-|AIza|glpat-|eyJ)[A-Za-z0-9._-]+", 0, 24),
}
BASE_KINDS = ("assign", "access", "hex")

OWN_SHARE = 0.5  # a value belongs to the owner of more than this share of the repositories that hold it
LIVE_DISTINCT_CHARS = 8  # a live credential has at least so many different characters


def _found(text: Column, kind: str) -> Column:
    """All matches of a kind in order: the length of the text before each since the last one, its length, its secret."""
    pattern, group, _ = KINDS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.split(text, pattern, -1)
    rows = F.transform(
        F.arrays_zip(matches.alias("m"), F.slice(pieces, 1, F.greatest(F.size(matches), F.lit(1))).alias("p")),
        lambda x: F.struct(
            F.lit(kind).alias("kind"),
            F.char_length(x["p"]).alias("gap"),
            F.char_length(x["m"]).alias("size"),
            (F.regexp_extract(x["m"], pattern, group) if group else x["m"]).alias("secret"),
        ),
    )
    none = F.array().cast("array<struct<kind:string,gap:int,size:int,secret:string>>")
    return F.when(F.regexp_like(text, F.lit(pattern)), rows).otherwise(none)


def candidate_spans(scanned: DataFrame) -> DataFrame:
    """One row per candidate that is long enough, with ``start`` and ``end`` in characters."""
    each = scanned.where(F.size("found") > 0).select("row", "id", "owner", "repository", F.posexplode("found").alias("i", "x"))
    before = Window.partitionBy("row", "x.kind").orderBy("i")
    end = F.sum(F.col("x.gap") + F.col("x.size")).over(before)
    least = F.create_map(*[F.lit(v) for kind, (_, _, n) in KINDS.items() for v in (kind, n)])
    return (
        each.select("row", "id", "owner", "repository", "x.*", end.alias("end"))
        .where(F.char_length("secret") >= least[F.col("kind")])
        .select(
            "row", "id", "owner", "repository", "kind", (F.col("end") - F.col("size")).alias("start"), "end",
            F.sha2("secret", 256).alias("hash"),
            F.size(F.array_distinct(F.split("secret", ""))).alias("distinct_chars"),
        )
    )


def ownership(spans: DataFrame) -> DataFrame:
    """For each secret's hash: how many distinct repositories and owners have it, and the most repositories of one owner."""
    return (
        spans.groupBy("hash", "owner", "repository").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("n_repositories"))
        .groupBy("hash").agg(
            F.sum("n_repositories").alias("n_repositories"),
            F.count(F.lit(1)).alias("n_owners"),
            F.max("n_repositories").alias("n_of_one_owner"),
        )
    )


def find_secrets(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    owner_column: str = "source",
    repository_column: str = "doc_id",
) -> DataFrame:
    """One row per document: ``id`` and ``spans``, an array of (start, rank, kind, end, live, copied,
    n_owners, n_repositories).

    Spans are in order of start, then of kind as listed in ``KINDS`` (``rank``).
    """
    text = F.coalesce(text_column, F.lit(""))
    scanned = write_once(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_column).alias("id"),
            F.col(owner_column).alias("owner"),
            F.col(repository_column).alias("repository"),
            F.concat(*[_found(text, kind) for kind in KINDS]).alias("found"),
        ),
        "secret-candidates",
    )
    spans = write_once(candidate_spans(scanned), "secret-spans")
    owners = ownership(spans).select(fresh_key(F.col("hash")).alias("owned"), "n_repositories", "n_owners", "n_of_one_owner")
    copied = F.col("n_of_one_owner") <= OWN_SHARE * F.col("n_repositories")
    rank = F.create_map(*[F.lit(v) for i, kind in enumerate(KINDS) for v in (kind, i)])
    judged = (
        spans.join(owners, fresh_key(F.col("hash")) == F.col("owned"))
        .select(
            "row", "id",
            F.struct(
                "start", rank[F.col("kind")].alias("rank"), "kind", "end",
                (~copied & (F.col("distinct_chars") >= LIVE_DISTINCT_CHARS)).alias("live"),
                copied.alias("copied"), "n_owners", "n_repositories",
            ).alias("span"),
        )
    )
    each = scanned.select("row", "id", F.lit(None).cast(judged.schema["span"].dataType).alias("span"))
    return (
        each.unionByName(judged)
        .groupBy("row")
        .agg(F.first("id").alias("id"), F.array_sort(F.collect_list("span")).alias("spans"))
        .drop("row")
    )
