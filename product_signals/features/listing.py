"""Listing launch readiness and market competition features."""

from __future__ import annotations

from product_signals.features.family import FeatureFamily, build_struct_signal
from product_signals.functions.expressions import literal
from product_signals.operators.trailing import Latest
from product_signals.settings import ReadinessRules
from product_signals.sources.schemas import COMPETITION, READINESS

# Assumed conversion rate uplift for listings with video. For reporting only; it does not affect unit economics.
VIDEO_UPLIFT = 0.05

AUDIT_SIGNAL = build_struct_signal(READINESS, "audit", through="keyword_coverage_pct")
COMPETITION_SIGNAL = build_struct_signal(
    COMPETITION, "rivals", through="sov_top_competitors"
)

_LATEST_AUDIT = {
    "audit_date": Latest(AUDIT_SIGNAL, "audit.date"),
    **{
        name: Latest(AUDIT_SIGNAL, f"audit.{name}")
        for name in ("images_count", "has_video", "keyword_coverage_pct")
    },
}

COMPETITION_SHARE = FeatureFamily(
    columns=("observed_date", "sov_top_competitors"),
    measures={
        "observed_date": Latest(COMPETITION_SIGNAL, "rivals.date"),
        "sov_top_competitors": Latest(COMPETITION_SIGNAL, "rivals.sov_top_competitors"),
    },
)


def build_readiness_family(rules: ReadinessRules) -> FeatureFamily:
    """Build features that check the latest listing audit against ``rules``. All are null if there is no audit.

    A null image count or video flag fails its check, while null keyword coverage makes its check null. If any check
    is null, ``readiness_pass`` is null, even when another check has failed.
    """

    def build_check(rule: object, condition: str) -> str:
        return (
            "boolean(NULL)" if rule is None else f"nvl2(audit_date, {condition}, NULL)"
        )

    min_images = rules.min_images
    require_video = rules.require_video
    min_coverage = rules.keyword_coverage_min
    checks = {
        "readiness_images_ok": build_check(
            min_images, f"(images_count >= {literal(min_images)}) IS TRUE"
        ),
        "readiness_video_ok": build_check(
            require_video, "has_video IS TRUE" if require_video else "true"
        ),
        "readiness_coverage_ok": build_check(
            min_coverage, f"keyword_coverage_pct >= {literal(min_coverage)}"
        ),
    }
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in checks)
    formulas = {
        **checks,
        "readiness_pass": f"IF({all_not_null}, {' AND '.join(checks)}, NULL)",
        "readiness_cvr_uplift_pct": f"nvl2(audit_date, IF(has_video, {literal(VIDEO_UPLIFT)}, 0), NULL)",
    }
    return FeatureFamily(tuple(formulas), _LATEST_AUDIT, formulas)
