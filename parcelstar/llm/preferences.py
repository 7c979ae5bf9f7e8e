"""Preference pairs as one prompt and two completions.

A pair holds a chosen and a rejected conversation that begin alike. The turns they share are
rendered once, as the prompt; what follows in each is its completion. Only the words of the
assistant are to be learnt, so a completion comes with the ranges of characters that count.

All steps are column functions on the pair's own row; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

TURN = "array<struct<role: string, text: string>>"
_HEAD, _END = "concat('<|', coalesce(t.role, 'user'), '|>\\n')", "<|end|>\\n"


def _render(turns: str) -> str:
    return f"array_join(transform({turns}, t -> concat({_HEAD}, coalesce(t.text, ''), '{_END}')), '')"


def _mask(turns: str) -> str:
    """Ranges of the assistant's texts, each with the mark that ends it, in the rendered turns."""
    start, length = f"s.at + length({_HEAD})", f"length(coalesce(t.text, '')) + length('{_END}')"
    ranges = "array<struct<start: int, length: int>>"
    return f"""aggregate({turns}, named_struct('at', 0, 'found', CAST(array() AS {ranges})),
        (s, t) -> named_struct('at', {start} + {length}, 'found', IF(t.role = 'assistant',
            array_append(s.found, named_struct('start', {start}, 'length', {length})), s.found)), s -> s.found)"""


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``pairs(pair_id, chosen, rejected)``, both arrays of ``(role, text)`` → ``pair_id``,
    ``shared_turns``, ``prompt``, and for ``chosen`` and ``rejected`` the completion's text and its
    ``_mask``, an array of ``(start, length)`` in characters; ``usable`` tells whether the two differ
    and both have something to learn.

    A null conversation has no turns, a null text is empty, and a null role is the user's. If one
    conversation goes on where the other ends, the other's completion is empty.
    """
    empty = f"CAST(array() AS {TURN})"
    return pairs.selectExpr(
        "pair_id", f"coalesce(CAST(chosen AS {TURN}), {empty}) AS a", f"coalesce(CAST(rejected AS {TURN}), {empty}) AS b").selectExpr(
        "*", """coalesce(array_position(zip_with(slice(a, 1, least(size(a), size(b))), slice(b, 1, least(size(a), size(b))),
                (x, y) -> x <=> y), false), 0) AS differ""").selectExpr(
        "*", "CAST(IF(differ > 0, differ - 1, least(size(a), size(b))) AS INT) AS shared_turns").selectExpr(
        "pair_id", "shared_turns", "slice(a, 1, shared_turns) AS prompt", "slice(a, shared_turns + 1, size(a)) AS a",
        "slice(b, shared_turns + 1, size(b)) AS b").selectExpr(
        "pair_id", "shared_turns", f"{_render('prompt')} AS prompt",
        f"{_render('a')} AS chosen", f"{_mask('a')} AS chosen_mask", f"{_render('b')} AS rejected", f"{_mask('b')} AS rejected_mask").selectExpr(
        "*", "size(chosen_mask) > 0 AND size(rejected_mask) > 0 AS usable")
