"""Represent a sequence of score updates as a clamped affine function with five parameters.

Each step multiplies the score by a `factor` of at least 1, adds a `gain` and clamps the result to
64 bits. Any sequence of steps composes into one *effect*, `level + slope * (score - anchor)`,
clamped to [`low`, `high`]. Storing the effect rather than the final score allows the initial score
to change later.

The anchor is the input score whose output is closest to zero. Once the slope reaches 2**65, every
other input saturates at `low` or `high`, so capping the slope there keeps values exact and bounded.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from newsloom.functions.numbers import MAX_BIGINT, MIN_BIGINT

_WIDE_DECIMAL = "decimal(38,0)"
_MAX_SLOPE = 2**65

EFFECT_TYPE = f"struct<slope {_WIDE_DECIMAL}, anchor bigint, level {_WIDE_DECIMAL}, low bigint, high bigint>"


def compose_effect(steps: str) -> Column:
    """Compose an array of (factor, gain) structs, in order, into a single effect."""
    slope = "(effect.slope * step.factor)"
    level = "(effect.level * step.factor + step.gain)"
    anchor = _clamp_sql(f"effect.anchor - round({level} / {slope})")
    fields = [
        f"least({slope}, {_MAX_SLOPE})",
        "anchor",
        _clamp_sql(
            f"{level} + {slope} * (anchor - effect.anchor)",
            -_MAX_SLOPE // 2,
            _MAX_SLOPE // 2,
        ),
        *[
            _clamp_sql(
                f"CAST(effect.{bound} AS {_WIDE_DECIMAL}) * step.factor + step.gain"
            )
            for bound in ("low", "high")
        ],
    ]
    identity = f"CAST(struct(1, 0, 0, {MIN_BIGINT}, {MAX_BIGINT}) AS {EFFECT_TYPE})"
    composed = f"transform(array({anchor}), anchor -> CAST(struct({', '.join(fields)}) AS {EFFECT_TYPE}))[0]"
    return expr(f"aggregate({steps}, {identity}, (effect, step) -> {composed})")


def apply_effects(score: str, effects: str) -> Column:
    """Apply the `effects` array, in order, to the bigint `score`; return `score` if either is null."""
    max_distance = f"ceil({2 * _MAX_SLOPE} / effect.slope)"
    distance = _clamp_sql(
        f"CAST(so_far AS {_WIDE_DECIMAL}) - effect.anchor",
        f"-{max_distance}",
        max_distance,
    )
    next_score = _clamp_sql(
        f"effect.level + effect.slope * {distance}", "effect.low", "effect.high"
    )
    final_score = (
        f"aggregate({effects}, {score}, (so_far, effect) -> bigint({next_score}))"
    )
    return expr(f"if({score} IS NULL OR {effects} IS NULL, {score}, {final_score})")


def _clamp_sql(
    value: str, low: int | str = MIN_BIGINT, high: int | str = MAX_BIGINT
) -> str:
    return f"least(greatest({value}, {low}), {high})"
