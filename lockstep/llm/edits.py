"""Edit distances of many pairs of texts at once.

A column of the distance table is kept as two bits per letter (one more or one less than the letter before), so a handful of operations on
long integers moves a whole column on by one letter. The columns of many pairs stand side by side in the same integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

BATCH_BYTES = 8192
#: Pairs whose letters are held in memory together.
PAIRS_AT_ONCE = 2000
#: Many pairs of short texts are compared faster by letters, side by side, than by words.
FEW_PAIRS, LONG_TEXT = 200, 400
#: The most words of a text that are aligned; the table for this takes a bit for each pair of words.
MOST_WORDS = 8192


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _differing(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both texts without what they begin and end with in common."""
    for _ in range(2):
        n = min(len(a), len(b))
        other = a[:n] != b[:n]
        same = int(other.argmax()) if other.any() else n
        a, b = a[same:][::-1], b[same:][::-1]
    return a, b


def _columns(pairs: list[tuple[np.ndarray, np.ndarray]], width: int) -> tuple[int, Iterator[tuple[int, list[int]]]]:
    """A bit for every letter of the first texts, ``width`` bytes a pair, and for each letter of the second ones: which bits equal it, and the pairs that end there."""
    tables, rows = [np.zeros((1, width), np.uint8)], 1
    letters = np.zeros((max(len(b) for _, b in pairs), len(pairs)), np.int64)
    ends: dict[int, list[int]] = {}
    for i, (a, b) in enumerate(pairs):
        known, of = np.unique(a, return_inverse=True)
        bits = np.zeros((len(known), 8 * width), np.uint8)
        bits[of, np.arange(len(a))] = 1
        tables.append(np.packbits(bits, axis=1, bitorder="little"))
        at = np.minimum(np.searchsorted(known, b), len(known) - 1)
        letters[:len(b), i] = np.where(known[at] == b, rows + at, 0)
        rows += len(known)
        ends.setdefault(len(b), []).append(i)
    table = np.concatenate(tables)
    full = int.from_bytes(b"".join(((1 << len(a)) - 1).to_bytes(width, "little") for a, _ in pairs), "little")
    return full, ((int.from_bytes(table.take(row, 0).tobytes(), "little"), ends.get(step, [])) for step, row in enumerate(letters, 1))


def _unmatched(pairs: list[tuple[np.ndarray, np.ndarray]], width: int) -> list[int]:
    """Letters of the longer (second) texts outside the longest common subsequence."""
    full, columns = _columns(pairs, width)
    free = full
    for equal, _ in columns:  # past its end, a pair meets no equal letters and stays as it is
        hit = free & equal
        free = (free + hit | free ^ hit) & full
    left = free.to_bytes(width * len(pairs), "little")
    return [len(b) - len(a) + int.from_bytes(left[i * width:(i + 1) * width], "little").bit_count() for i, (a, b) in enumerate(pairs)]


def _together(pairs: list[tuple[np.ndarray, np.ndarray]], width: int) -> list[int]:
    """Edit distances of pairs of which the first text has fewer than 8 * ``width`` letters."""
    full, columns = _columns(pairs, width)
    first = int.from_bytes((b"\1" + bytes(width - 1)) * len(pairs), "little")
    out, more, less = [0] * len(pairs), full, 0
    for step, (equal, ended) in enumerate(columns, 1):
        down = equal | less
        across = ((equal & more) + more ^ more) | equal
        up = less | ((across | more) & full ^ full)
        back = more & across
        up, back = (up << 1) & full | first, (back << 1) & full
        more, less = back | (down | up) ^ full, up & down
        for i in ended:
            own, at = (1 << len(pairs[i][0])) - 1, 8 * width * i
            out[i] = step + (more >> at & own).bit_count() - (less >> at & own).bit_count()
    return out


def few_words_differ(a: str, b: str, edits: int) -> bool:
    """Whether ``edits`` letters suffice if the texts keep a longest common subsequence of their words and all between is replaced."""
    x, y = a.split(" "), b.split(" ")
    if len(x) == len(y) and sum(max(len(v), len(w)) for v, w in zip(x, y) if v != w) <= edits:
        return True
    for _ in range(2):  # leave out what both begin and end with
        same = next((i for i, (v, w) in enumerate(zip(x, y)) if v != w), min(len(x), len(y)))
        x, y = x[same:][::-1], y[same:][::-1]
    if max(len(x), len(y)) > MOST_WORDS:
        return False
    places: dict[str, int] = {}
    for i, word in enumerate(x):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(x)) - 1
    free, table = full, [full]
    for word in y:
        if word in places:
            hit = free & places[word]
            free = (free + hit | free ^ hit) & full
        table.append(free)
    i, j, total, left, right = len(x), len(y), 0, 0, 0
    while i and j and total <= edits:
        if table[j] >> i - 1 & 1:
            i -= 1
            left += len(x[i]) + 1
        elif not table[j - 1] >> i - 1 & 1:
            j -= 1
            right += len(y[j]) + 1
        else:
            i, j, total, left, right = i - 1, j - 1, total + max(left, right), 0, 0
    return total + max(left + sum(map(len, x[:i])) + i, right + sum(map(len, y[:j])) + j) <= edits


def distances(a: Sequence[str], b: Sequence[str]) -> np.ndarray:
    """The least number of letters to insert, delete or replace that turns ``a[i]`` into ``b[i]``, for each i."""
    return _in_batches([_differing(_letters(x), _letters(y)) for x, y in zip(a, b, strict=True)], _together)


def within(a: Sequence[str], b: Sequence[str], edits: Sequence[int]) -> np.ndarray:
    """Whether at most ``edits[i]`` edits turn ``a[i]`` into ``b[i]``, for each i.

    Texts that have most words in common are told by these alone. Of the others, the longest common subsequence, which is cheaper to find than the
    distance, decides most: letters outside it can all be deleted and inserted, and no letter of the longer text stays without an edit unless it is in one.
    """
    pairs, edits = [_differing(_letters(x), _letters(y)) for x, y in zip(a, b, strict=True)], np.asarray(edits, np.int64)
    short, long = (np.array([f(len(x), len(y)) for x, y in pairs], np.int64) for f in (min, max))
    out, open_ = long <= edits, (long > edits) & (long - short <= edits)
    at = np.flatnonzero(open_)
    by_words = at if len(at) < FEW_PAIRS else at[long[at] > LONG_TEXT]
    out[by_words] = [few_words_differ(a[i], b[i], edits[i]) for i in by_words]
    at = at[~out[at]]
    common = long[at] - _in_batches([pairs[i] for i in at], _unmatched)
    out[at] = short[at] + long[at] - 2 * common <= edits[at]
    at = at[~out[at] & (long[at] - common <= edits[at])]
    out[at] = _in_batches([pairs[i] for i in at], _together) <= edits[at]
    return out


def similar_pairs(texts: Sequence[str], groups: np.ndarray, x: np.ndarray, y: np.ndarray, share: float) -> np.ndarray:
    """Whether ``texts[x[i]]`` and ``texts[y[i]]``, of one group, differ by at most ``share`` of the longer one's letters, for each i.

    Where a group has many pairs, the distances of its texts to one of them bound those of the pairs from both sides: a
    text that is far from it is also far from all that are close to it.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    allowed = np.floor(share * np.maximum(sizes[x], sizes[y])).astype(np.int64)
    out, left = np.zeros(len(x), bool), np.arange(len(x))
    for _ in range(4):
        left = left[np.argsort(groups[x[left]], kind="stable")]
        own, middle = [], []
        for pairs in np.split(left, np.flatnonzero(np.diff(groups[x[left]])) + 1):
            rows, times = np.unique(np.concatenate([x[pairs], y[pairs]]), return_counts=True)
            if len(pairs) > 3 * len(rows):
                own.append(rows)
                middle.append(np.full(len(rows), rows[np.argsort(times, kind="stable")[len(rows) // 2]]))
        if not own:
            break
        rows, centres = np.concatenate(own), np.concatenate(middle)
        far = np.full(len(texts), -1)
        far[rows] = distances([texts[i] for i in rows], [texts[i] for i in centres])
        a, b = far[x[left]], far[y[left]]
        known = (a >= 0) & (b >= 0)
        close, apart = known & (a + b <= allowed[left]), known & (abs(a - b) > allowed[left])
        out[left[close]] = True
        left = left[~close & ~apart]
    for at in range(0, len(left), PAIRS_AT_ONCE):
        few = left[at:at + PAIRS_AT_ONCE]
        out[few] = within([texts[i] for i in x[few]], [texts[i] for i in y[few]], allowed[few])
    return out


def _in_batches(pairs: list[tuple[np.ndarray, np.ndarray]], measure: Callable) -> np.ndarray:
    """``measure`` of pairs, the shorter text first, taking texts of about the same length together."""
    cut = [sorted(p, key=len) for p in pairs]
    out = np.array([len(y) for _, y in cut], np.int64)  # right where the shorter text is empty
    batch: list[int] = []
    order = sorted((i for i, (x, _) in enumerate(cut) if len(x)), key=lambda i: (len(cut[i][0]) // 64, len(cut[i][1])))
    for i, after in zip(order, [*order[1:], None]):
        batch.append(i)
        width = len(cut[i][0]) // 8 + 1
        if after is None or len(cut[after][0]) // 64 > len(cut[batch[0]][0]) // 64 + 1 or width * len(batch) >= BATCH_BYTES:
            out[batch] = measure([cut[k] for k in batch], max(len(cut[k][0]) for k in batch) // 8 + 1)
            batch = []
    return out
