"""Pre-tokenization: split texts into the segments within which BPE merges bytes.

Which characters are letters or numbers depends on the Unicode version, and the `regex` module uses
a newer one than the compiled tokenizer libraries. Arrow's tables match those libraries, so they are
the reference: a character that only `regex` recognises is treated as unassigned.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# The published pre-tokenization pattern for the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONCHARACTER = 0xFFFF


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _from_code_points(code_points: np.ndarray) -> str:
    return code_points.astype("<u4").tobytes().decode("utf-32-le", errors="ignore")


def _flag_recent_characters() -> np.ndarray:
    """Return a mask of the code points that are alphanumeric in `regex` but not in Arrow."""
    all_code_points = np.arange(sys.maxunicode + 1)
    regex_alnum = pa.array(
        regex.findall(r"[\p{L}\p{N}]", _from_code_points(all_code_points))
    )
    recent_chars = regex_alnum.filter(pc.invert(pc.utf8_is_alnum(regex_alnum)))
    return np.isin(all_code_points, _to_code_points("".join(recent_chars.to_pylist())))


_IS_RECENT = _flag_recent_characters()


def split(pattern: str, text: str) -> list[str]:
    """Return all matches of `pattern` in order. The pattern must have no capturing groups."""
    if not text.isascii():
        code_points = _to_code_points(text)
        if (is_recent := _IS_RECENT[code_points]).any():
            masked = _from_code_points(np.where(is_recent, _NONCHARACTER, code_points))
            return [
                text[slice(*match.span())] for match in regex.finditer(pattern, masked)
            ]
    return regex.findall(pattern, text, concurrent=False)
