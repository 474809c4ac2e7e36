"""Benchmark leaks against plain edit distances, on items and texts made up for the test."""

from __future__ import annotations

import random
import resource

from churnwise.llm import decontamination as dec

LETTERS = "abcdefghij klmnop qrst uvwxyz "


def letters(draw, n):
    return "".join(draw.choice(LETTERS) for _ in range(n)).replace("  ", " e").strip(" ").ljust(n, "x")


def least_edits(item, text):
    """Fewest edits between the item and any passage of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def edited(draw, text, edits):
    for _ in range(edits):
        at = draw.randrange(len(text))
        text = text[:at] + draw.choice(["", "#", "#" + text[at]]) + text[at + 1 :]
    return text


def test_items_within_the_edits_are_found_and_no_others():
    draw = random.Random(3)
    items = [letters(draw, draw.choice([50, 70, 100, 101, 180, 260])) for _ in range(25)]
    index = dec.ItemIndex.build(list(enumerate(items)), dec.Q, dec.EDIT_RATE)
    for i, item in enumerate(items):
        for edits in (0, int(len(item) * dec.EDIT_RATE), int(len(item) * dec.EDIT_RATE) + 3):
            text = f"{letters(draw, draw.randrange(90))} {edited(draw, item, edits)} {letters(draw, 40)}"
            found = {n: place for n, *place in dec.leaks(text, index)}
            distance = least_edits(item, text)
            parts = [least_edits(item[o : o + dec.WINDOW], text) for o in [*range(0, len(item) - dec.WINDOW, 50), max(0, len(item) - dec.WINDOW)]]
            allowed = int(min(len(item), dec.WINDOW) * dec.EDIT_RATE)
            assert set(found) == ({i} if min(parts) <= allowed or distance <= int(len(item) * dec.EDIT_RATE) else set())
            if found and found[i][3] and edits == 0:
                assert found[i][2] == distance == 0 and text[found[i][0] : found[i][1]] == item


def test_part_of_a_long_item_and_short_items():
    draw = random.Random(8)
    long = letters(draw, 600)
    items = [(1, long), (2, "What is 2+2?"), (3, " Über\tuns "), (4, "   "), (5, ""), (6, "is")]
    index = dec.ItemIndex.build(items, dec.Q, dec.EDIT_RATE)
    for start in range(0, 451, 30):
        (found,) = dec.leaks(f"0 {long[start : start + 150]} 1", index)
        assert found[0] == 0 and not found[4] and found[2] - found[1] >= dec.WINDOW - 5
    assert dec.leaks("so WHAT is\n2+2? yes", index) == [(1, 3, 15, 0, True), (5, 8, 10, 0, True)]
    assert dec.leaks("Über uns", index) == [(2, 0, 8, 0, True)]
    assert dec.leaks("überÜber uns this", index) == []


def test_many_questions_with_one_opening_in_one_document():
    draw = random.Random(2)
    opening = letters(draw, 50)
    items = [opening + letters(draw, 60) for _ in range(1500)]
    index = dec.ItemIndex.build(list(enumerate(items)), dec.Q, dec.EDIT_RATE)
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    assert [f[0] for f in dec.leaks("\n".join(items), index)] == list(range(1500))
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 500_000
