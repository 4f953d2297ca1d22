"""Default settings for the training recipe. Each can be overridden through job arguments."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise


@dataclass(frozen=True)
class DurationLimits:
    """An inclusive range of clip durations in seconds."""

    shortest: float
    longest: float

    def __post_init__(self) -> None:
        if not 0 < self.shortest <= self.longest < math.inf:
            raise ValueError(
                f"duration limits must be finite, positive and in order: {self}"
            )


def validate_bucket_edges(edges: Sequence[float]) -> tuple[float, ...]:
    """Check that edges are positive, finite and strictly increasing, and return them as floats."""
    edges = tuple(map(float, edges))
    if not all(low < high for low, high in pairwise((0.0, *edges, math.inf))):
        raise ValueError(
            f"bucket edges must be positive, finite and ascending: {edges}"
        )
    return edges


@dataclass(frozen=True)
class BucketPlan:
    """Duration buckets and their batch sizes.

    ``n`` edges define ``n + 1`` buckets with inclusive upper bounds. If only ``n`` batch sizes
    are given, the unbounded last bucket reuses the last size.
    """

    edges: Sequence[float]
    batch_sizes: Sequence[int]

    def __post_init__(self) -> None:
        edges, sizes = validate_bucket_edges(self.edges), tuple(self.batch_sizes)
        if len(sizes) == len(edges):
            sizes += sizes[-1:]
        if len(sizes) != len(edges) + 1:
            raise ValueError(
                f"{len(sizes)} batch sizes do not match {len(edges)} bucket edges"
            )
        if any(size < 1 or size != int(size) for size in sizes):
            raise ValueError(f"batch sizes must be positive whole numbers: {sizes}")
        object.__setattr__(self, "edges", edges)
        object.__setattr__(self, "batch_sizes", tuple(map(int, sizes)))


def require_positive(**values: float) -> None:
    """Raise ``ValueError`` if any value is not positive, to fail before Spark work starts."""
    for name, value in values.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, got {value}")


SEED = 42
SAMPLE_RATE = 16_000

SHARD_LIMITS = DurationLimits(0.1, 20.0)
TRAINING_LIMITS = DurationLimits(0.1, 30.0)
UPPER_LIMITS_IN_USE = (16.7, 20.0, 30.0)

NUM_SHARDS = 256
TAR_SHUFFLE_BUFFER = 2_048
STREAM_BUFFER = 10_000

NUM_TRAINERS = 8
TRAINING_BATCH_SIZE = 32
VALIDATION_BATCH_SIZE = 16
TRANSCRIPTION_BATCH_SIZE = 32
EPOCHS = 30
VALIDATION_INTERVAL = 0.5
MAX_STEPS = 100_000
STEPS_PER_EPOCH = 1_000
CHECKPOINTS_TO_KEEP = 5

NUM_BUCKETS = 20
BATCH_BUDGET_SECONDS = 2_000.0

# Recommended and fine-grained bucket plans: upper edges in seconds, batch sizes in clips.
MAIN_BUCKETS = BucketPlan(
    edges=(
        2.186,
        3.616,
        4.895,
        5.631,
        6.292,
        6.896,
        7.552,
        8.223,
        8.894,
        10.238,
        10.913,
        12.464,
        13.345,
        14.291,
        15.374,
        16.66,
        18.161,
    ),
    batch_sizes=(
        1024,
        512,
        512,
        256,
        256,
        256,
        256,
        128,
        128,
        128,
        128,
        128,
        128,
        64,
        64,
        64,
        64,
        64,
    ),
)
FINE_BUCKETS = BucketPlan(
    edges=(
        2.1141,
        2.867,
        3.276,
        3.636,
        3.96,
        4.248,
        4.536,
        4.824,
        5.064,
        5.328,
        5.616,
        5.9011,
        6.1779,
        6.4603,
        6.7351,
        7.0229,
        7.32,
        7.6784,
        8.0477,
        8.496,
        8.9199,
        9.396,
        10.0,
        10.62,
        11.4924,
        12.6526,
        13.8,
        15.3,
        17.3141,
    ),
    batch_sizes=(
        256,
        128,
        128,
        128,
        128,
        128,
        128,
        64,
        64,
        64,
        64,
        64,
        64,
        64,
        64,
        64,
        64,
        64,
        64,
        32,
        32,
        32,
        32,
        32,
        32,
        32,
        16,
        16,
        16,
    ),
)


@dataclass(frozen=True)
class FeedSettings:
    """The weighted, bucketed feed. ``passes`` is the number of draws per row of the mixture."""

    plan: BucketPlan = MAIN_BUCKETS
    limits: DurationLimits = TRAINING_LIMITS
    passes: float = 1.0
    trainers: int = NUM_TRAINERS
    steps_per_epoch: int = STEPS_PER_EPOCH
    max_steps: int = MAX_STEPS
    seed: int = SEED

    def __post_init__(self) -> None:
        field_names = ("passes", "trainers", "steps_per_epoch", "max_steps")
        require_positive(**{name: getattr(self, name) for name in field_names})


RECOMMENDED_FEED = FeedSettings()

# Languages in aggregate tokenizer order, and each language's token id offset in the model.
LANGUAGES = ("en", "hi")
FIRST_TOKEN_IDS = {"en": 0, "hi": 1024}
LANGUAGE_WEIGHTS = {"hi": 0.8, "en": 0.2}
# The language added by fine-tuning. It gets a new vocabulary and is used for checkpoint selection.
NEW_LANGUAGE = "hi"
NEW_VOCABULARY_SIZE = 256
FULL_VOCABULARY_SIZE = 1_024
CHARACTER_COVERAGE = 0.99
