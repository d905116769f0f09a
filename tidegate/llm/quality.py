"""Document quality from a text's own evidence and what its site and path are like.

The evidence is a naive Bayes score over binned text measures. Sites differ, though, and
a short or odd text says little about itself, so its prior comes from where it was found:
the mean expected quality of the path, shrunk toward that of its site, which is itself
shrunk toward the global mean. The weight of each parent is estimated from how much the
groups really differ (empirical Bayes), so sparse sites stay near the global prior. All
counts and means cover every row and are grouped sums of a few numbers.

Well-written texts can be abusive too; that is judged apart, by their words (``abuse``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.llm.abuse import Marks, learn_marks
from tidegate.llm.arrays import FINE_BYTES, flat_text, slices
from tidegate.llm.tables import documents, labels
from tidegate.session import run_dir

#: Text measures in [0, 1], each cut into ``BINS`` equal steps.
MEASURES = ["upper", "symbols", "digits", "repeated", "bars", "long_words", "marked_ends"]
BINS = 8
#: Rows are rejected when the probability of good quality is below this.
THRESHOLD = 0.5
#: Rows are rejected when the probability of a toxic text is above this.
TOXIC = 0.95


def _classes() -> np.ndarray:
    """Per byte: 1 upper case, 2 symbol, 3 digit, 4 bar, 5 white space, 0 other."""
    kinds = np.zeros(256, np.uint8)
    kinds[65:91] = 1
    kinds[[ord(c) for c in "!#$%&*+=<>@^~_{}[]\\/"]] = 2
    kinds[48:58] = 3
    kinds[ord("|")] = 4
    kinds[[9, 10, 11, 12, 13, 32]] = 5
    return kinds


_CLASS = _classes()


def _measure(batches: Iterator[pa.RecordBatch], marks: Marks) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", FINE_BYTES):
        data, bounds = flat_text(part.column(part.schema.get_field_index("text")))
        kinds = _CLASS[data]
        size = np.maximum(np.diff(bounds), 1)

        def share(hit: np.ndarray, of: np.ndarray = size) -> np.ndarray:
            total = np.r_[0, np.cumsum(hit)]
            return np.minimum(1.0, (total[bounds[1:]] - total[bounds[:-1]]) / of)

        space = kinds == 5
        word_end = ~space & np.r_[space[1:], True]
        word_end[bounds[1:][np.diff(bounds) > 0] - 1] |= ~space[bounds[1:][np.diff(bounds) > 0] - 1]
        total = np.r_[0, np.cumsum(word_end)]
        words = np.maximum(total[bounds[1:]] - total[bounds[:-1]], 1)
        raw, repeated = data.tobytes(), []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = raw[a:b].split()
            repeated.append(sum(map(bytes.__eq__, own, own[1:])) / max(1, len(own)))
        columns = [
            share(kinds == 1),
            share(kinds == 2),
            share(kinds == 3),
            np.array(repeated, float),
            share(kinds == 4, words),
            np.minimum(1.0, size / words / 40),
            share(word_end & (kinds == 2), words),
        ]
        bins = [np.minimum(np.ceil(c * BINS), BINS).astype(np.int32) for c in columns]
        kept = [part.column(i) for i in range(part.num_columns - 1)]
        toxicity = 1 / (1 + np.exp(-np.clip(marks.odds(data, bounds), -50, 50)))
        yield pa.record_batch(
            [*kept, pa.array(np.stack(bins, 1).tolist(), pa.list_(pa.int32())), pa.array(toxicity)],
            names=[*part.schema.names[:-1], "bins", "toxicity"],
        )


def _evidence(measured: DataFrame, labelled: DataFrame) -> tuple[float, list[list[float]]]:
    """Global log odds of good quality, and per measure and bin the log likelihood ratio."""
    known = measured.join(labelled.where("good is not null").select("key", "good").distinct(), "key")
    counts = (
        known.select("good", F.posexplode("bins").alias("measure", "bin"))
        .groupBy("good", "measure", "bin")
        .count()
        .collect()  # at most two rows per measure and bin
    )
    table = np.ones((2, len(MEASURES), BINS + 1)) * 0.5
    for row in counts:
        table[int(row["good"]), row["measure"], row["bin"]] += row["count"]
    totals = table.sum(2)
    ratio = np.log(table[1] / totals[1][:, None]) - np.log(table[0] / totals[0][:, None])
    return float(np.log(totals[1, 0] / totals[0, 0])), ratio.tolist()


def _logit(p: Column) -> Column:
    bounded = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def _weight(groups: DataFrame, mean: float) -> float:
    """How many rows a parent's mean counts for: within-group over between-group variance.

    A moment estimate over groups (``n`` rows, ``total`` expected quality).
    """
    between = F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - mean, 2))
    spread, rows, count = groups.agg(between, F.sum("n"), F.count(F.lit(1))).first()
    if not rows or count < 2:
        return 100.0
    within = max(mean * (1 - mean), 1e-6)
    excess = max(spread / rows - within * count / rows, 1e-6)
    return float(min(max(within / excess, 1.0), 1e4))


def score_quality(
    df: DataFrame, key: str, text: str, site: str, path: str, known: DataFrame
) -> DataFrame:
    """Quality of every row: ``key, site, path, evidence, prior, toxicity, quality, kept``.

    ``quality`` and ``toxicity`` are probabilities; a row is kept if it is good and not
    toxic. ``known`` has ``key``, ``good`` and ``toxic`` (0 or 1) of labelled rows; null
    labels are ignored, and without labels every row gets 0.5 and stays. ``path`` is a part of
    ``site``. Null sites and paths are groups of their own; null texts count as empty;
    repeated rows are scored alike. Other columns are ignored.
    """
    rows = df.select(
        df[key].alias("key"), df[site].alias("site"), df[path].alias("path"), df[text].alias("text")
    )
    kind = {n: t for n, t in rows.dtypes}
    marks = learn_marks(rows.select("key", "text"), known)
    columns = f"key {kind['key']}, site {kind['site']}, path {kind['path']}, bins array<int>, toxicity double"
    # Texts are read once; all that follows works on these few numbers per row.
    folder = run_dir(df.sparkSession, "quality")
    rows.mapInArrow(lambda batches: _measure(batches, marks), columns).write.parquet(f"{folder}/measures")
    measured = df.sparkSession.read.parquet(f"{folder}/measures")
    start, ratios = _evidence(measured, known)
    table = F.array(*[F.array(*map(F.lit, r)) for r in ratios])
    evidence = sum(
        (F.get(F.get(table, F.lit(i)), F.get("bins", F.lit(i))) for i in range(len(MEASURES))), F.lit(0.0)
    )
    scored = measured.select("key", "site", "path", "toxicity", evidence.alias("evidence"))
    expected = 1 / (1 + F.exp(-(F.col("evidence") + start)))

    paths = scored.groupBy("site", "path").agg(
        F.count(F.lit(1)).alias("n"), F.sum(expected).alias("total")
    )
    sites = paths.groupBy("site").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    rows_all, total = sites.agg(F.sum("n"), F.sum("total")).first()
    mean = total / rows_all if rows_all else 0.5
    by_site, by_path = _weight(sites, mean), _weight(paths, mean)
    site_mean = (F.col("total") + by_site * mean) / (F.col("n") + by_site)
    sites = sites.select(F.col("site").alias("of"), site_mean.alias("site_mean"))
    path_mean = (F.col("total") + by_path * F.col("site_mean")) / (F.col("n") + by_path)
    priors = paths.join(sites, F.col("site").eqNullSafe(F.col("of"))).select(
        F.col("site").alias("in_site"), F.col("path").alias("in_path"), path_mean.alias("prior")
    )
    here = F.col("site").eqNullSafe(F.col("in_site")) & F.col("path").eqNullSafe(F.col("in_path"))
    quality = 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("prior")))))
    return (
        scored.join(priors, here)
        .select("key", "site", "path", "evidence", "prior", "toxicity", quality.alias("quality"))
        .withColumn("kept", (F.col("quality") >= THRESHOLD) & (F.col("toxicity") <= TOXIC))
        .withColumnRenamed("key", key)
    )


def known_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents as ``key, good, toxic``."""
    return labels(spark, data_dir).select(F.col("doc_id").alias("key"), F.col("quality").alias("good"), "toxic")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; the sections of a site are its languages."""
    return score_quality(documents(spark, data_dir), "doc_id", "text", "source", "lang", known_quality(spark, data_dir))
