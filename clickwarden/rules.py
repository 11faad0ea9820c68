"""Detection rule parameters.

A rule is the four numbers every detector needs:

* ``count`` (N): click threshold,
* ``window`` (W): window length in seconds,
* ``slide`` (S): window slide in seconds (windowed policy only),
* ``expire`` (E): ban length, cache freshness and bucket width in seconds.

``cache_ttl`` is the lifetime given to entries written to the score cache.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Rule:
    count: int = 20
    window: int = 10
    slide: int = 1
    expire: int = 600
    cache_ttl: int = 600

    def __post_init__(self) -> None:
        if self.count < 0 or self.window <= 0 or self.slide <= 0 or self.expire <= 0:
            raise ValueError(f"invalid rule {self}")


# The detector's stated requirement: more than 20 clicks in 10 s bans an address
# for 10 minutes; windows slide by 1 s.
DEFAULT_RULE = Rule()


def rule_profiles(settings: DataFrame) -> DataFrame:
    """Normalise a rule-settings table (profile, count, window_s, slide_s, expire_s, cache_ttl_s)."""
    return settings.selectExpr(
        "profile",
        "cast(count as bigint) as count",
        "cast(window_s as bigint) as window_s",
        "cast(slide_s as bigint) as slide_s",
        "cast(expire_s as bigint) as expire_s",
        "cast(cache_ttl_s as bigint) as cache_ttl_s",
    )
