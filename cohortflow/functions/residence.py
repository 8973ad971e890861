"""Resolution of a student's commune of residence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from .text import fold_text


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_of_folded(folded: Column, config: FlowConfig = DEFAULT_CONFIG) -> Column:
    """Country bucket of an already folded residence text, by exact match.

    One map lookup, so the folded text is computed once per row however many
    countries there are. The result is never NULL: anything unmatched,
    NULL included, falls into ``config.unknown_bucket``.
    """
    pairs = []
    for name, bucket in config.country_buckets.items():
        pairs += [F.lit(name), F.lit(bucket)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), folded), F.lit(config.unknown_bucket))


def residence_bucket(pays_res: Column | str, config: FlowConfig = DEFAULT_CONFIG) -> Column:
    """Country bucket of a residence text: the folded text must match exactly.

    Texts with blanks around them, empty texts, unknown countries and NULL
    all fall into ``config.unknown_bucket``.
    """
    return bucket_of_folded(fold_text(_col(pays_res)), config)


def resolve_residence(
    raw_com_id: Column | str, pays_res: Column | str, config: FlowConfig = DEFAULT_CONFIG
) -> Column:
    """Commune id used by every count.

    A known commune id is kept as it is, even when it collides with a bucket
    code; only a NULL id consults the residence text (``coalesce`` stops at
    the first non-NULL value, so known ids never fold any text).
    """
    return F.coalesce(_col(raw_com_id), residence_bucket(pays_res, config)).cast("int")


def bucket_label(com_id: Column | str, config: FlowConfig = DEFAULT_CONFIG) -> Column | None:
    """Fixed label of a bucket id, NULL for any other id."""
    c = _col(com_id)
    expr = None
    for bucket, label in sorted(config.bucket_labels.items()):
        expr = F.when(c == bucket, F.lit(label)) if expr is None else expr.when(c == bucket, F.lit(label))
    return expr
