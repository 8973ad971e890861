"""Column functions: text folding, residence resolution, grade recoding, exact means."""

from .exact import round_half_away, scaled_mean, unscale
from .grades import cycle_to_grade, is_panel_cycle_code, is_secondary_grade
from .residence import bucket_label, bucket_of_folded, residence_bucket, resolve_residence
from .text import fold_text

__all__ = [
    "bucket_label",
    "bucket_of_folded",
    "cycle_to_grade",
    "fold_text",
    "is_panel_cycle_code",
    "is_secondary_grade",
    "residence_bucket",
    "resolve_residence",
    "round_half_away",
    "scaled_mean",
    "unscale",
]
