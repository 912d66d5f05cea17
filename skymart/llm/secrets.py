"""Secrets in texts, told from copied examples by how many owners and repositories hold the same value.

Everything is built from column expressions and aggregates, so the scan stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.llm import spans
from skymart.session import checkpointed

#: Kind, pattern, the group that holds the secret value, and its least length.
KINDS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: Long mixed tokens, which count as secrets only if a single owner has them, in few repositories.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}", 0, 20)

def _matches(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches in their order: characters since the last one, own characters, value, and whether
    the value is long enough.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(whole.alias("whole"), value.alias("value"), F.split(text, pattern, -1).alias("before"))
    # The last part is the text after the last match.
    matches = F.transform(F.filter(parts, lambda p: p["whole"].isNotNull()), lambda p: F.struct(
        F.char_length(p["before"]).alias("gap"), F.char_length(p["whole"]).alias("width"), p["value"].alias("value"),
        (F.char_length(p["value"]) >= least).alias("fits")))
    return F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), F.when(text.rlike(pattern), matches).alias("matches"))


def candidates(scanned: DataFrame) -> DataFrame:
    """One row per base match and opaque token: row, owner, repository, start, rank, kind, end, value and overlaps.

    ``scanned`` has ``found``, the matches of every kind. Adding up lengths gives their places, in windows of one text
    each; overlaps says whether an opaque token shares characters with a base match.
    """
    matches = (scanned.select("row", "owner", "repository", F.inline("found")).select("*", F.posexplode("matches").alias("place", "match"))
               .drop("matches").repartition("row"))
    end = F.sum(F.col("match.gap") + F.col("match.width")).over(Window.partitionBy("row", "rank").orderBy("place"))
    is_base, value = F.col("rank") < len(KINDS), F.col("match.value")
    hits = matches.withColumn("end", end).filter(F.col("match.fits") & (is_base | (value.rlike("[A-Z]") & value.rlike("[a-z]"))))
    hits = hits.select("row", "owner", "repository", (F.col("end") - F.col("match.width")).alias("start"), "rank", "kind", "end", value.alias("value"))
    reached = F.max(F.when(is_base, F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
    follows = F.min(F.when(is_base, F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start")))
    return hits.withColumn("overlaps", F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(follows < F.col("end"), F.lit(False)))


def ownership(values: DataFrame) -> DataFrame:
    """(code, owners, repositories): how many distinct owners and repositories hold each value.

    ``values`` has code, owner and repository. Counts are summed per owner first, so a value that everyone
    copies never gathers its rows in one task.
    """
    held = values.select("code", "owner", "repository").distinct()
    return (held.groupBy("code", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("code").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str = "doc_id", copied_from: int = 3, copied_in: int = 10) -> DataFrame:
    """One row per row of ``docs``: ``key``, base and found spans, n_live and n_copied.

    A value is widely copied if ``copied_from`` owners or more hold it, or ``copied_in`` repositories or more, be
    they all of one owner. ``base`` holds the matches of the fixed patterns; n_copied counts those whose value is
    widely copied, as examples are, and n_live the others. ``found`` adds opaque tokens that only one owner holds,
    that are not widely copied and that overlap no base match. Null and empty texts have no spans; a null owner or
    repository counts as one of its own. Rows with a null or repeated key each keep their own result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    scanned = checkpointed(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.array(*(_matches(body, rank, *kind) for rank, kind in enumerate([*KINDS, OPAQUE]))).alias("found")))
    hits = candidates(scanned).withColumn("code", F.sha2("value", 256)).drop("value")
    judged = hits.join(ownership(hits), "code")
    is_base = F.col("rank") < len(KINDS)
    copied = (F.col("owners") >= copied_from) | (F.col("repositories") >= copied_in)
    span = F.struct("start", "rank", "kind", "end")
    per_row = judged.groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(is_base, span))).cast(spans.SPANS).alias("base"),
        F.array_sort(F.collect_list(F.when(is_base | ((F.col("owners") == 1) & ~copied & ~F.col("overlaps")), span))).cast(spans.SPANS).alias("found"),
        F.count_if(is_base & ~copied).alias("n_live"),
        F.count_if(is_base & copied).alias("n_copied"))
    return scanned.select("row", "id").join(per_row, "row", "left").select(
        F.col("id").alias(key), F.coalesce("base", spans.none()).alias("base"), F.coalesce("found", spans.none()).alias("found"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"))
