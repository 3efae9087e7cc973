"""Terms of the toxicity model and what their pairs can express, on texts made up here."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fillsight.llm import toxicity


def terms(text: str | None) -> set[int]:
    return set(toxicity.hashed_terms(pa.array([text], pa.string()))[1].tolist())


def test_every_part_of_a_text_gives_terms():
    assert terms("unfriendly") & terms("unfriended")  # they share a stem ...
    assert terms("unfriendly") != terms("unfriended")  # ... but are different words
    assert terms("坏蛋") <= terms("今天天气很好坏蛋走开")  # anywhere in a clause without spaces
    assert terms("дружелюбный") != terms("дружественный")
    assert terms(None) == terms("") == terms(" .,\n") == set()


def test_pairs_say_what_single_terms_cannot():
    """Texts with a and b or with c and d are toxic, those with a and d or with c and b are not.

    In any sum of single weights the two toxic texts together weigh as much as the two others.
    """
    kinds = {"a b": (50, 1), "c d": (10, 1), "a d": (15, 0), "c b": (25, 0)}
    texts, labels = zip(*((text, label) for text, (n, label) in kinds.items() for _ in range(8 * n)))
    rows, found = toxicity.hashed_terms(pa.array(texts))
    machine = toxicity.fit(rows, found, np.array(labels, float))
    scores = machine.text_scores(pa.array(list(kinds)))
    assert scores[:2].min() > 0.7 and scores[2:].max() < 0.3
