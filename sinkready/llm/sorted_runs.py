"""Front coding of sorted byte strings, and a k-way loser tree merge that tracks longest common prefixes (LCPs).

Based on Ng and Kakehi, "Merging String Sequences by Longest Common Prefixes" (2008), and Bingmann,
Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

_EXHAUSTED = -1


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the LCP length of ``a`` and ``b``, skipping the first ``known`` bytes, which are assumed equal."""
    length = min(len(a), len(b))
    difference = int.from_bytes(a[known:length], "big") ^ int.from_bytes(
        b[known:length], "big"
    )
    return length - (difference.bit_length() + 7) // 8


def front_code(strings: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Encode each string as (LCP length with the previous string, remaining bytes)."""
    previous = b""
    for string in strings:
        lcp = common_prefix(previous, string)
        yield lcp, string[lcp:]
        previous = string


def merge(
    runs: Sequence[Iterable[tuple[int, bytes]]],
) -> Iterator[tuple[int, int, bytes]]:
    """Merge front-coded sorted runs, yielding (run index, LCP length with the previous output, string) in order.

    Each node stores the loser of its comparison and that string's LCP with the winner. All LCPs on
    a replay path are therefore relative to the last output, and the string with the longer LCP sorts
    first. Bytes are only compared on a tie, starting after the common prefix.
    """
    if not runs:
        return
    readers = [iter(run) for run in runs]
    n_runs = len(readers)
    heads = [b""] * n_runs
    lcps = [0] * n_runs
    losers = [0] * n_runs

    def advance(run: int) -> None:
        lcps[run], remainder = next(readers[run], (_EXHAUSTED, b""))
        heads[run] = heads[run][: lcps[run]] + remainder

    def compare_heads(a: int, b: int) -> tuple[int, int]:
        if lcps[a] != lcps[b] or lcps[a] == _EXHAUSTED:
            return (a, b) if lcps[a] > lcps[b] else (b, a)
        lcp = common_prefix(heads[a], heads[b], lcps[a])
        if heads[a][lcp : lcp + 1] > heads[b][lcp : lcp + 1]:
            a, b = b, a
        lcps[b] = lcp
        return a, b

    for run in range(n_runs):
        advance(run)
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1]
    while lcps[winner] != _EXHAUSTED:
        yield winner, lcps[winner], heads[winner]
        advance(winner)
        node = (n_runs + winner) // 2
        while node:
            if lcps[losers[node]] >= lcps[winner]:
                winner, losers[node] = compare_heads(winner, losers[node])
            node //= 2
