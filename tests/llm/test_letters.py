"""Which texts have a language at all."""

from roundlake.llm.language import LETTER


def test_number_signs_are_no_letters():
    assert not any(LETTER.search(text) for text in ("½", "12 ²", "Ⅷ ", "_ 3!", ""))
    assert all(LETTER.search(text) for text in ("é", "12 日", "ª"))
