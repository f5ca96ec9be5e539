"""Rows shared by the text operators' tests."""

from __future__ import annotations

import pytest

# Made up for these tests: nulls, blanks, unusual white space and characters, one very long text.
ODD_TEXTS = [None, "", "   \n\t", "one", "two words", "a\x1cb c\x85d e f g h", "ÄÖ ß ñ é 😀 ▁ x\x00y z", "w " * 30000]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    return ODD_TEXTS
