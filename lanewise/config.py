"""Parameters of the pipeline, carried by one frozen object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PipelineConfig:
    # Lanes whose distinct mileages spread by more than this many miles are
    # reported as inconsistent.
    mileage_spread_threshold: float = 100.0
    # Quantiles of the global price outlier bounds.
    outlier_lower_quantile: float = 0.01
    outlier_upper_quantile: float = 0.99
    # Highest share of flagged non-zero values before the outlier-rate check warns.
    outlier_rate_warn_max: float = 0.04
    # 'include' keeps outliers in lane statistics, 'exclude' leaves them out.
    outliers_mode: str = "include"
    # Tukey fence multiplier.
    iqr_multiplier: float = 1.5
    # Windows, in hours, of the on-time tolerance sweep.
    on_time_windows: tuple[int, ...] = (24, 8, 6, 4, 2)
    # Minimum delivered loads for a lane to enter the price ranking.
    min_lane_loads: int = 10
    # Row cap of ad-hoc analyst queries.
    adhoc_row_limit: int = 200

    def __post_init__(self) -> None:
        if not 0.0 <= self.outlier_lower_quantile < self.outlier_upper_quantile <= 1.0:
            raise ValueError("outlier quantiles must satisfy 0 <= lower < upper <= 1")
        if self.outliers_mode not in ("include", "exclude"):
            raise ValueError("outliers_mode must be 'include' or 'exclude'")


DEFAULT_CONFIG = PipelineConfig()
