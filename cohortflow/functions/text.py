"""Accent- and case-folding of free text, as a JVM-side column expression."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters with a stroke or other mark that Unicode does not decompose,
# and the base letter each one folds to.
UNDECOMPOSED_LETTERS = {
    "Ø": "O", "ø": "o", "Ł": "L", "ł": "l", "Đ": "D", "đ": "d",
    "Ħ": "H", "ħ": "h", "Ŧ": "T", "ŧ": "t", "ı": "i",
}

# Lower-case ligatures and the letters each one stands for.
LIGATURES = {"æ": "ae", "œ": "oe", "ß": "ss", "ĳ": "ij"}


@lru_cache(maxsize=1)
def accent_map() -> tuple[str, str]:
    """Pairs of (accented, plain) letters for ``F.translate``.

    Built by rule: every letter whose canonical decomposition is one ASCII
    letter plus combining marks folds to that letter. All of them lie in
    the range searched.
    """
    source, target = [], []
    for code in range(0x00C0, 0x2200):
        ch = chr(code)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if base != ch and len(base) == 1 and base.isascii() and base.isalpha():
            source.append(ch)
            target.append(base)
    for ch, base in UNDECOMPOSED_LETTERS.items():
        source.append(ch)
        target.append(base)
    return "".join(source), "".join(target)


def fold_text(col: Column | str) -> Column:
    """Lower-case ``col`` and strip its accents, precomposed or combining.

    Combining marks are removed with a regular expression and precomposed
    letters are translated to their base letter; ligatures are written out. Blanks are kept, so
    ``' France'`` does not fold to ``'france'``. NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    source, target = accent_map()
    folded = F.lower(F.translate(F.regexp_replace(c, r"\p{M}", ""), source, target))
    for ligature, letters in LIGATURES.items():
        folded = F.replace(folded, F.lit(ligature), F.lit(letters))
    return folded
