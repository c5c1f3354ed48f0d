"""Find personal data in texts: patterns, and a character model that adds to them.

The patterns find e-mail and IP addresses, payment cards and phone numbers in
their usual forms. A bidirectional LSTM with a CRF on top reads characters and
learns from labelled spans what such data look like, so that it also finds
forms that the patterns miss. It is written and trained in numpy.

All these data have a digit or an @. The model therefore reads windows around
these signs, whole texts long where they stand close. Long stretches are read in
windows that overlap; where two disagree, the one whose edge is further away
decides, and the joined labels are turned into spans once for the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from feedflow.llm.blocks import TextBlock, map_blocks

KINDS = ["email", "ip", "card", "phone"]
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Characters that a match consists of, so that patterns read only their stretches;
#: each begins where a match can begin at the earliest.
STRETCHES = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9._%+@-]*"),
    "ip": re.compile(r"[0-9]+\.[0-9.]+"),
    "card": re.compile(r"[0-9][0-9\x20-]{12,}"),
    "phone": re.compile(r"\+[\x20().0-9-]+"),
}

#: Labels: outside, then begin and inside of each kind.
LABELS = 1 + 2 * len(KINDS)
#: Kinds of characters that the model reads: letters, capitals, digits, others,
#: white space, and each of these signs.
SIGNS = "@.+-()_/:,"
CODES = 5 + len(SIGNS)
WINDOW = 64
MARGIN = 16
HIDDEN = 12
#: Labelled windows that the model learns from, and how often it sees them.
TRAINING_WINDOWS = 1000
EPOCHS = 12
#: A span that only the model finds needs this mean probability of its labels.
SURE = 0.8

Span = tuple[int, int, int]  # start, end, number of its kind


def _passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        double = digit * 2 if place % 2 else digit
        total += double - 9 if double > 9 else double
    return total % 10 == 0


def _holds(kind: str, text: str) -> bool:
    """Whether a match of a pattern is one in earnest."""
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))
    digits = re.sub("[^0-9]", "", text)
    if kind == "card":
        return 14 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, leftmost first and without overlap within a kind."""
    found = []
    for number, kind in enumerate(KINDS):
        if kind == "email" and "@" not in text:
            continue
        for stretch in STRETCHES[kind].finditer(text):
            for match in PATTERNS[kind].finditer(stretch[0]):
                if _holds(kind, match[0]):
                    found.append((stretch.start() + match.start(), stretch.start() + match.end(), number))
    return sorted(found, key=lambda span: (span[0], span[2]))


def _codes() -> np.ndarray:
    codes = np.full(0x250, 3, np.int8)
    for first, last, code in (("a", "z", 0), ("A", "Z", 1), ("0", "9", 2)):
        codes[ord(first) : ord(last) + 1] = code
    codes[0xC0:] = 0
    codes[[ord(x) for x in " \t\n\r"]] = 4
    for place, sign in enumerate(SIGNS):
        codes[ord(sign)] = 5 + place
    return codes


CHARACTER_CODES = _codes()


def character_codes(text: str) -> np.ndarray:
    """The kind of each character of ``text``."""
    return CHARACTER_CODES[np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 0x24F)]


def window_starts(codes: np.ndarray) -> np.ndarray:
    """Starts of windows that cover every digit and @ with ``MARGIN`` characters about it."""
    signs = np.flatnonzero((codes == 2) | (codes == 5))
    if not len(signs):
        return signs
    step = WINDOW - 2 * MARGIN
    breaks = np.flatnonzero(np.diff(signs) > 2 * MARGIN)
    first = signs[np.concatenate([[0], breaks + 1])] - MARGIN
    last = signs[np.concatenate([breaks, [len(signs) - 1]])]
    count = np.maximum(last - first - MARGIN, 0) // step + 1
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(first, count) + place * step


def windows_of(values: np.ndarray, starts: np.ndarray, blank: int) -> np.ndarray:
    """``WINDOW`` values from each start, ``blank`` beyond the ends."""
    padded = np.concatenate([np.full(WINDOW, blank, values.dtype), values, np.full(2 * WINDOW, blank, values.dtype)])
    return padded[starts[:, None] + WINDOW + np.arange(WINDOW)]


def labels_of(length: int, spans: Sequence[Span]) -> np.ndarray:
    labels = np.zeros(length, np.int8)
    for start, end, kind in spans:
        if not labels[start:end].any():
            labels[start:end] = 2 + 2 * kind
            labels[start] = 1 + 2 * kind
    return labels


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Two LSTMs over character kinds, one from each side, and a CRF over labels."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.weights = {"out": rng.normal(0, 0.1, (2 * HIDDEN + 1, LABELS)), "next": np.zeros((LABELS, LABELS))}
        for side in ("left", "right"):
            self.weights[f"{side}_in"] = rng.normal(0, 0.3, (CODES, 4 * HIDDEN))
            self.weights[f"{side}_in"][:, HIDDEN : 2 * HIDDEN] += 1  # remember at first
            self.weights[f"{side}_hidden"] = rng.normal(0, 0.3, (HIDDEN, 4 * HIDDEN))

    def _read(self, codes: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states after each character, and what the gradient needs."""
        rows, length = codes.shape
        hidden = cell = np.zeros((rows, HIDDEN))
        states, steps = np.empty((rows, length, HIDDEN)), []
        for t in range(length):
            gates = self.weights[f"{side}_in"][codes[:, t]] + hidden @ self.weights[f"{side}_hidden"]
            take, keep, show = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            new = np.tanh(gates[:, 3 * HIDDEN :])
            steps.append((hidden, cell, take, keep, show, new))
            cell = keep * cell + take * new
            hidden = show * np.tanh(cell)
            states[:, t] = hidden
        return states, [*steps, (hidden, cell)]

    def _unread(self, codes: np.ndarray, side: str, steps: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the LSTM's weights, given those of its states."""
        inputs = np.zeros_like(self.weights[f"{side}_in"])
        hiddens = np.zeros_like(self.weights[f"{side}_hidden"])
        d_hidden = d_cell = np.zeros((len(codes), HIDDEN))
        for t in range(codes.shape[1] - 1, -1, -1):
            before, cell_before, take, keep, show, new = steps[t]
            squashed = np.tanh(steps[t + 1][1])
            d_hidden = d_hidden + slope[:, t]
            d_cell = d_cell + d_hidden * show * (1 - squashed**2)
            gates = np.hstack(
                [
                    d_cell * new * take * (1 - take),
                    d_cell * cell_before * keep * (1 - keep),
                    d_hidden * squashed * show * (1 - show),
                    d_cell * take * (1 - new**2),
                ]
            )
            np.add.at(inputs, codes[:, t], gates)
            hiddens += before.T @ gates
            d_hidden = gates @ self.weights[f"{side}_hidden"].T
            d_cell = d_cell * keep
        return {f"{side}_in": inputs, f"{side}_hidden": hiddens}

    def _label_scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[list, list]]:
        left, left_steps = self._read(codes, "left")
        right, right_steps = self._read(codes[:, ::-1], "right")
        states = np.concatenate([left, right[:, ::-1], np.ones((*codes.shape, 1))], axis=2)
        return states @ self.weights["out"], states, (left_steps, right_steps)

    def _sums(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-sums over all labellings up to and from each character, and in total."""
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, scores.shape[1]):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + self.weights["next"], 1) + scores[:, t]
        for t in range(scores.shape[1] - 2, -1, -1):
            behind[:, t] = _log_sum(self.weights["next"] + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        return ahead, behind, _log_sum(ahead[:, -1], 1)

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean negative log-likelihood of ``labels`` and its gradients."""
        scores, states, steps = self._label_scores(codes)
        ahead, behind, total = self._sums(scores)
        rows = len(codes)
        known = np.eye(LABELS)[labels]
        slope = (np.exp(ahead + behind - total[:, None, None]) - known) / rows
        onward = (scores + behind)[:, 1:, None, :] + ahead[:, :-1, :, None] + self.weights["next"]
        moves = np.exp(onward - total[:, None, None, None]).sum(axis=(0, 1))
        seen = np.einsum("bti,btj->ij", known[:, :-1], known[:, 1:])
        loss = total.sum() - (scores * known).sum() - (self.weights["next"] * seen).sum()
        found = {"next": (moves - seen) / rows, "out": np.einsum("bth,btl->hl", states, slope)}
        back = slope @ self.weights["out"].T
        found |= self._unread(codes, "left", steps[0], back[:, :, :HIDDEN])
        found |= self._unread(codes[:, ::-1], "right", steps[1], back[:, ::-1, HIDDEN : 2 * HIDDEN])
        return loss / rows, found

    def train(self, codes: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, batch: int = 64) -> None:
        """Adam over all windows, ``epochs`` times in random order."""
        rng, turn = np.random.default_rng(1), 0
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(codes))
            for at in range(0, len(order), batch):
                turn += 1
                _, slopes = self.gradients(codes[order[at : at + batch]], labels[order[at : at + batch]])
                for name, slope in slopes.items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.01 * (slope**2 - square[name])
                    step = mean[name] / (1 - 0.9**turn)
                    self.weights[name] -= 0.02 * step / (np.sqrt(square[name] / (1 - 0.99**turn)) + 1e-8)

    def decode(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best labelling of each window, and the probability of each label in it."""
        scores, _, _ = self._label_scores(codes)
        ahead, behind, total = self._sums(scores)
        best, back = scores[:, 0], []
        for t in range(1, codes.shape[1]):
            options = best[:, :, None] + self.weights["next"]
            back.append(options.argmax(axis=1))
            best = options.max(axis=1) + scores[:, t]
        labels = [best.argmax(axis=1)]
        for choice in reversed(back):
            labels.append(choice[np.arange(len(codes)), labels[-1]])
        path = np.stack(labels[::-1], axis=1)
        chances = np.exp(ahead + behind - total[:, None, None])
        return path, np.take_along_axis(chances, path[:, :, None], 2)[:, :, 0]

    def spans(self, codes: np.ndarray) -> list[Span]:
        """Spans of a whole text from the labels of all its windows."""
        starts = window_starts(codes)
        labels, sure = np.zeros(len(codes) + 1, np.int8), np.zeros(len(codes) + 1)
        inside = np.full(len(codes), -1)
        depth = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
        for at in range(0, len(starts), 512):
            some = starts[at : at + 512]
            path, chance = self.decode(windows_of(codes, some, 4))
            for start, row, chances in zip(some.tolist(), path, chance, strict=True):
                a, b = max(start, 0), min(start + WINDOW, len(codes))
                mine = slice(a - start, b - start)
                deeper = depth[mine] > inside[a:b]
                inside[a:b][deeper] = depth[mine][deeper]
                labels[a:b][deeper] = row[mine][deeper]
                sure[a:b][deeper] = chances[mine][deeper]
        kind = np.where(labels > 0, (labels - 1) // 2, -1)
        begins = np.flatnonzero((kind >= 0) & ((labels % 2 == 1) | (kind != np.append(-1, kind[:-1]))))
        out = []
        for n, start in enumerate(begins.tolist()):
            limit = begins[n + 1] if n + 1 < len(begins) else len(codes)
            end = start + int(np.argmax(np.append(kind[start:limit] != kind[start], True)))
            if sure[start:end].mean() >= SURE:
                out.append((start, end, int(kind[start])))
        return out


_WINDOWS = StructType([StructField("windows", ArrayType(StringType()))])
_SPANS = StructType(
    [StructField(name, ArrayType(ArrayType(LongType()))) for name in ("pattern_spans", "model_spans")]
)


def _texts(block: TextBlock) -> list[str]:
    return [block.data[a:b].tobytes().decode() for a, b in zip(block.offsets, block.offsets[1:], strict=False)]


def _signs_about(block: TextBlock) -> list[pa.Array]:
    """The windows of each text, as texts."""
    out = []
    for text in _texts(block):
        starts = window_starts(character_codes(text)).tolist()
        out.append([text[max(start, 0) : start + WINDOW] for start in starts])
    return [pa.array(out, pa.list_(pa.string()))]


#: Other ways to write a phone number or a card, which the model learns too.
PHONE_FORMS = ["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "+1-{}-{}-{}", "+1.{}.{}.{}"]
CARD_SEPARATORS = [" ", "-", ".", "/"]


def training_set(windows: Sequence[str], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Codes and labels of windows; spans are labelled by the patterns.

    Half of the phones and cards are written anew in another form.
    """
    rng = np.random.default_rng(seed)
    codes, labels = [], []
    for text in windows:
        spans = pattern_spans(text)
        if len(spans) == 1 and spans[0][2] >= 2 and rng.random() < 0.5:
            start, end, kind = spans[0]
            digits = re.sub("[^0-9]", "", text[start:end])
            if KINDS[kind] == "card":
                new = CARD_SEPARATORS[rng.integers(4)].join(digits[i : i + 4] for i in range(0, len(digits), 4))
            else:
                new = PHONE_FORMS[rng.integers(5)].format(digits[-10:-7], digits[-7:-4], digits[-4:])
            text = text[:start] + new + text[end:]
            spans = [(start, start + len(new), kind)]
        for into, values, blank in ((codes, character_codes(text), 4), (labels, labels_of(len(text), spans), 0)):
            into.append(windows_of(values, np.zeros(1, np.int64), blank)[0])
    return np.stack(codes), np.stack(labels)


def train_tagger(docs: DataFrame) -> Tagger | None:
    """Train on up to ``TRAINING_WINDOWS`` different windows of ``docs``; None without any."""
    windows = map_blocks(docs, _signs_about, _WINDOWS, []).select(F.explode("windows").alias("text")).distinct()
    rows = windows.orderBy(F.xxhash64("text"), "text").limit(TRAINING_WINDOWS).collect()
    if not rows:
        return None
    tagger = Tagger()
    tagger.train(*training_set([row.text for row in rows]))
    return tagger


def find_personal_data(docs: DataFrame, keep: Sequence[str] = ("doc_id",), tagger: Tagger | None = None) -> DataFrame:
    """``pattern_spans`` and ``model_spans`` of every text, and the columns ``keep``.

    A span is an array (start, end, number of its kind in ``KINDS``), in code
    points, its end exclusive. The model's spans never overlap the patterns'.
    Null and empty texts have none. Without ``tagger`` one is trained on ``docs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger or train_tagger(docs))

    def compute(block: TextBlock) -> list[pa.Array]:
        by_pattern, by_model = [], []
        for text in _texts(block):
            codes = character_codes(text)
            known = pattern_spans(text) if (codes == 2).any() or (codes == 5).any() else []
            more = shared.value.spans(codes) if shared.value else []
            taken = labels_of(len(text), known)
            by_pattern.append(known)
            by_model.append([span for span in more if not taken[span[0] : span[1]].any()])
        kind = pa.list_(pa.list_(pa.int64()))
        return [pa.array([[list(span) for span in row] for row in rows], kind) for rows in (by_pattern, by_model)]

    return map_blocks(docs, compute, _SPANS, keep)
