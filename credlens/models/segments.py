"""Behaviour segments of devices, by k-means on how much of each kind they expose."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    get,
    lit,
    log1p,
    sqrt,
    struct,
)

from credlens.execution.scratch import materialize
from credlens.schemas import COUNT_COLUMNS

SEGMENTS = 5

# A split is settled once at most this share of the records is nearer to another segment's mean.
_MAX_MISPLACED = 0.005

Point = tuple[float, ...]


def segment_records(
    facts: DataFrame, segments: int = SEGMENTS, seed: int = 1
) -> DataFrame:
    """Give every record a ``segment`` and its ``distance`` from that segment's mean.

    A record's vector is ln(1 + rows) for each of its five lists. Clustering runs on the distinct
    vectors, weighted by their records, which are far fewer. Segments are never empty and are
    numbered from the lightest exposure to the heaviest.
    """
    sizes = materialize(facts.select("record_id", *COUNT_COLUMNS), "record-sizes")
    shapes = materialize(sizes.groupBy(*COUNT_COLUMNS).count(), "distinct-sizes")

    centres = [tuple(row) for row in shapes.select(*_vector()).take(segments + 1)]
    if len(centres) > segments:
        centres = _k_means(shapes, segments, seed)
    split = _settle(shapes, centres, min(segments, shapes.count()))

    numbering = sorted(
        range(len(split.means)), key=lambda index: sum(split.means[index])
    )
    outcomes = [
        struct(
            lit(numbering.index(index)).alias("segment"),
            sqrt(_squared_distance(mean)).alias("distance"),
        )
        for index, mean in enumerate(split.means)
    ]
    outcome = get(array(*outcomes), _nearest(split.centres))
    return sizes.select("record_id", outcome.alias("outcome")).select(
        "record_id", "outcome.*"
    )


@dataclass(frozen=True)
class _Split:
    """Records belong to the nearest of ``centres``; ``means`` are the means of those segments."""

    centres: list[Point]
    means: list[Point]


def _vector() -> list[Column]:
    return [log1p(column).alias(column) for column in COUNT_COLUMNS]


def _squared_distance(point: Point) -> Column:
    return sum(
        (value - centre) ** 2 for value, centre in zip(_vector(), point, strict=True)
    )


def _nearest(points: list[Point]) -> Column:
    distances = array(*map(_squared_distance, points))
    return array_position(distances, array_min(distances)).cast("int") - 1


def _k_means(shapes: DataFrame, segments: int, seed: int) -> list[Point]:
    assembler = VectorAssembler(inputCols=list(COUNT_COLUMNS), outputCol="features")
    points = assembler.transform(shapes.select(*_vector(), "count"))
    model = KMeans(
        k=segments, weightCol="count", seed=seed, maxIter=100, tol=0.003
    ).fit(points)
    return [tuple(centre.tolist()) for centre in model.clusterCenters()]


def _settle(shapes: DataFrame, centres: list[Point], segments: int) -> _Split:
    """Check a split against its own means, and repair it until it holds.

    k-means may stop early or with an empty cluster. Moving to the means, and seeding a missing
    segment with the farthest vector, each lower the squared error, so this ends.
    """
    if not centres:
        origin = [(0.0,) * len(COUNT_COLUMNS)]
        return _Split(origin, origin)
    weight = col("count")
    while True:
        found = (
            shapes.groupBy(_nearest(centres))
            .agg(*(F.sum(value * weight) / F.sum(weight) for value in _vector()))
            .collect()
        )
        means = [tuple(row[1:]) for row in sorted(found)]
        if len(means) < segments:
            remoteness = array_min(array(*map(_squared_distance, means)))
            means.append(
                tuple(shapes.orderBy(remoteness.desc()).select(*_vector()).first())
            )
        else:
            moves = (_nearest(centres) != _nearest(means)).cast("long")
            if (
                shapes.agg(F.sum(moves * weight) / F.sum(weight)).first()[0]
                <= _MAX_MISPLACED
            ):
                return _Split(centres, means)
        centres = means
