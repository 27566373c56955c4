"""Reproducible stratified samples of titles.

Every (title, type) gets a pseudo-random key from a seeded 64-bit hash, so the same seed
and input always give the same sample.  Within each type the titles with the smallest keys
are drawn; the per-type numbering is distributed (``row_number_within``), so a type that
holds most titles is not funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.cleaning import null_sentinels
from stratum.operators.ranking import row_number_within
from stratum.sources.snapshot import snapshot_job

DEFAULT_SEED = 7
SAMPLE_SHARE = 0.01


def stratified_sample(
    population: DataFrame, stratum: str, item: str, share: float, seed: int
) -> DataFrame:
    """Exactly max(1, round(m * share)) distinct items from each stratum of m items.

    Draws are without replacement and every item of a stratum is equally likely.
    """
    items = population.select(item, stratum).where(F.col(item).isNotNull()).distinct()
    sizes = items.groupBy(stratum).agg(F.count(F.lit(1)).alias("m"))
    want = sizes.select(
        F.col(stratum).alias("_s"),
        F.greatest(F.lit(1), F.round(F.col("m") * F.lit(share))).cast("long").alias("take"),
    )
    keyed = items.withColumn("_key", F.xxhash64(F.lit(seed), F.col(item), F.coalesce(F.col(stratum), F.lit(""))))
    numbered = row_number_within(keyed, [stratum], [F.col("_key").asc(), F.col(item).asc()], "_n")
    chosen = numbered.join(want, F.col(stratum).eqNullSafe(F.col("_s"))).where(F.col("_n") <= F.col("take"))
    return chosen.select(item, stratum)


def stratified_title_sample(title_basics: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One percent of the titles of each title type (null a type), drawn reproducibly."""
    t = null_sentinels(title_basics.select("tconst", "titleType"))
    population = t.select("tconst", F.col("titleType").alias("title_type"))
    return stratified_sample(population, "title_type", "tconst", SAMPLE_SHARE, seed)


stratified_title_sample_job = snapshot_job(stratified_title_sample, "title_basics")
