"""Naive reference implementations of the operators, over lists of ``(doc_id, text)``."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations, groupby, takewhile
from math import log, log10

Doc = tuple[int | None, str | None]

END_TOKEN = b""


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def shingles(text: str | None) -> set[tuple]:
    tokens = words(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def find_near_duplicate_groups(docs: list[Doc], threshold_percent: int) -> list[tuple]:
    """Cluster by Jaccard similarity; return each ``doc_id``, shingle count and group's lowest id."""
    shingle_sets = [shingles(text) for _, text in docs]
    inverted_index = defaultdict(list)
    for row, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(row)
    groups = [{row} for row in range(len(docs))]
    for a, b in {
        pair
        for rows in set(map(tuple, inverted_index.values()))
        for pair in combinations(rows, 2)
    }:
        n_shared = (
            len(shingle_sets[a] & shingle_sets[b]) if groups[a] is not groups[b] else 0
        )
        if 100 * n_shared >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            for row in (merged := groups[a] | groups[b]):
                groups[row] = merged
    member_ids = [
        [docs[row][0] for row in group if docs[row][0] is not None] for group in groups
    ]
    return [
        (doc[0], len(shingle_set), min(ids, default=None))
        for doc, shingle_set, ids in zip(docs, shingle_sets, member_ids)
    ]


def find_repeated_spans(
    docs: list[Doc], length: int, keep_first: bool
) -> list[list[tuple[int, int]]]:
    """Return the byte spans covered by repeated ``length``-byte n-grams, for docs in corpus order."""
    texts = [(text or "").encode() for _, text in docs]
    hashes_by_doc = [
        [hash(text[i : i + length]) for i in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(ngram_hash for hashes in hashes_by_doc for ngram_hash in hashes)
    seen = set()
    spans = []
    for text, hashes in zip(texts, hashes_by_doc):
        covered = bytearray(len(text))
        for i, ngram_hash in enumerate(hashes):
            if ngram_hash in seen or (counts[ngram_hash] > 1 and not keep_first):
                covered[i : i + length] = b"x" * length
            seen.add(ngram_hash)
        spans.append([match.span() for match in re.finditer(b"x+", covered)])
    return spans


def remove_spans(value: str | bytes, spans: list[tuple[int, int]]) -> str | bytes:
    for start, end in reversed(spans):
        value = value[:start] + value[end:]
    return value


def winnow(hashes: list[int], window: int) -> list[tuple[int, int]]:
    """Return the position and value of the rightmost minimum hash in each window."""
    starts = range(max(len(hashes) - window + 1, bool(hashes)))
    windows = (range(start, min(start + window, len(hashes))) for start in starts)
    selected = (
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    )
    return [(position, hashes[position]) for position, _ in groupby(selected)]


def fingerprint_hashes(
    tokens: list[int], ngram_size: int = 5, window: int = 4
) -> set[int]:
    """Return the winnowing fingerprints of hashed tokens, hashing each n-gram from scratch."""
    ngram_hashes = []
    for start in range(max(len(tokens) - ngram_size + 1, bool(tokens))):
        value = 0
        for token in tokens[start : start + ngram_size]:
            value = ((value << 1 | value >> 63) ^ token) % 2**64
        ngram_hashes.append(value - 2**64 * (value >= 2**63))
    return {value for _, value in winnow(ngram_hashes, window)}


class SuffixTree:
    """A probabilistic suffix tree backed by dictionaries keyed by word sequence."""

    def __init__(self, texts: list[str | None], settings):
        self.settings = settings
        self.counts = Counter(
            (word,) for text in texts for word in [*words(text), END_TOKEN]
        )
        self.n_tokens = self.counts.total()
        self.total = self.n_tokens + 0.5 * (len(self.counts) + 1)
        for text in texts:
            padded = [END_TOKEN, *words(text), END_TOKEN]
            for size in range(2, settings.max_context + 2):
                self.counts.update(zip(*(padded[offset:] for offset in range(size))))
        self.listed = defaultdict(list)
        for sequence, count in self.counts.items():
            if len(sequence) > 1 and count >= settings.min_count:
                self.listed[sequence[:-1]].append(sequence[-1])
        divergent = [context for context in self.listed if self._diverges(context)]
        self.states = {
            context[offset:] for context in divergent for offset in range(len(context))
        }

    def _rest(self, context: tuple, listed_context: tuple) -> float:
        return 1 - sum(
            self.chance(word, context) for word in self.listed[listed_context]
        )

    def chance(self, word: bytes, context: tuple = ()) -> float:
        if not context:
            return (self.counts[(word,)] + 0.5) / self.total
        backoff_prob = self.chance(word, context[1:])
        weight = self.settings.smoothing
        if word in self.listed[context]:
            return (self.counts[(*context, word)] + weight * backoff_prob) / (
                self.counts[context] + weight
            )
        return (
            backoff_prob
            * self._rest(context, context)
            / self._rest(context[1:], context)
        )

    def _diverges(self, context: tuple) -> bool:
        next_words = self.listed[context]
        prob_pairs = [
            (self.chance(word, context), self.chance(word, context[1:]))
            for word in next_words
        ]
        prob_pairs.append(
            (self._rest(context, context), self._rest(context[1:], context))
        )
        divergence = sum(
            prob * log(prob / backoff_prob) for prob, backoff_prob in prob_pairs
        )
        return 2 * self.counts[
            context
        ] * divergence >= self.settings.min_divergence * len(next_words)

    def score(self, text: str | None) -> tuple[int, int, float, float]:
        """Return the token count, in-vocabulary count, and unigram and tree log10 probabilities."""
        padded = [END_TOKEN, *words(text), END_TOKEN]
        unigram_score = 0.0
        tree_score = 0.0
        for i, word in enumerate(padded[1:], 1):
            state = tuple(padded[max(i - self.settings.max_context, 0) : i])
            while state and state not in self.states:
                state = state[1:]
            unigram_score = unigram_score + log10(self.chance(word))
            tree_score = tree_score + log10(self.chance(word, state))
        return (
            len(padded) - 1,
            sum((word,) in self.counts for word in padded[1:]),
            unigram_score,
            tree_score,
        )


def build_infilling_example(doc_id: int | None, text: str | None) -> tuple:
    """Return the text length, infilling form, prefix length, middle length and example text."""
    text = text or ""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first_hash, second_hash, sample_hash, form_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or sample_hash % 100 >= 90:
        return len(text), "plain", None, None, text
    start, end = sorted([first_hash % (len(text) + 1), second_hash % (len(text) + 1)])
    prefix = text[:start]
    middle = text[start:end]
    suffix = text[end:]
    if form_hash % 100 < 20:
        return (
            len(text),
            "spm",
            start,
            end - start,
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return len(text), "psm", start, end - start, f"<P>{prefix}<S>{suffix}<M>{middle}"


def allocate_capped_shares(weights: dict, caps: dict, total: float) -> dict:
    """Allocate the total by weight, redistributing the excess until no share exceeds its cap."""
    capped = {}
    while True:
        uncapped = {key: weight for key, weight in weights.items() if key not in capped}
        scale = (total - sum(capped.values())) / (sum(uncapped.values()) or 1)
        newly_capped = {
            key: caps[key]
            for key, weight in uncapped.items()
            if weight * scale > caps[key]
        }
        if not newly_capped:
            return capped | {key: weight * scale for key, weight in uncapped.items()}
        capped |= newly_capped


def sainte_lague(votes: dict, seats: int) -> Counter:
    """Assign seats one at a time to the highest quotient, breaking ties by lowest key."""
    allocated = Counter()
    for _ in range(seats):
        allocated[
            min(
                votes,
                key=lambda key: (-Fraction(votes[key]) / (2 * allocated[key] + 1), key),
            )
        ] += 1
    return allocated


def find_spelling_variants(
    counts: Counter, min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    """Return (word, correction, root, count, neighbour count, correction count) by brute force."""
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    letters = ["", *set("".join(counts))]
    neighbours = {}
    corrections = {}
    for word, n in counts.items():
        edits = {
            word[:i] + letter + word[i + replaced :]
            for i in range(len(word) + 1)
            for letter in letters
            for replaced in (0, 1)
        }
        neighbours[word] = {
            candidate for candidate in edits - {word} if candidate in counts
        }
        best = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = best if best and counts[best] >= 2 * n else None

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections[word]),
        )
        for word, n in sorted(counts.items())
    ]


def split_units(text: str, unit: str) -> list[str]:
    """Split the text into paragraphs, lines or sentences, keeping trailing whitespace."""
    boundary_patterns = {
        "paragraph": rb"\n\s*\n",
        "line": rb"\n",
        "sentence": rb"\n|[.!?][^a-z0-9\s]{0,3}\s",
    }
    segments = [""]
    for word in re.findall(r"(?a)\s*(?:[^\s。！？]*[。！？]|\S+)\s*", text):
        segments[-1] += word
        cjk_terminator = unit == "sentence" and re.search("[。！？]", word)
        segments += [""] * bool(
            cjk_terminator
            or re.search(boundary_patterns[unit], word.lower().encode().lstrip())
        )
    return [segment for segment in segments if segment]


def _find_repeated_units(texts: list[str], unit: str) -> list[tuple]:
    """Return each duplicate unit's row, span, neighbours and its first occurrence's neighbours."""
    first_neighbours, duplicates = {}, []
    for row, text in enumerate(texts):
        padded = ["", *split_units(text, unit), ""]
        start = 0
        for segment, *neighbours in zip(padded[1:], padded, padded[2:]):
            if (key := tuple(words(segment.lower()))) in first_neighbours:
                duplicates.append(
                    (
                        row,
                        start,
                        start + len(segment),
                        neighbours,
                        first_neighbours[key],
                    )
                )
            first_neighbours.setdefault(key, neighbours)
            start += len(segment)
    return duplicates


def find_repeated_passages(
    texts: list[str], unit: str, min_words: int | None
) -> list[list[tuple]]:
    """Return spans of duplicate units and long repeats within units, for texts in corpus order."""

    def common_affix_length(segment: str, original: str, step: int) -> int:
        pairs = zip(
            re.findall(r"\S+\s*", segment)[::step], original.lower().split()[::step]
        )
        return sum(
            len(word)
            for word, _ in takewhile(
                lambda pair: pair[0].lower().split() == [pair[1]], pairs
            )
        )

    def mask_to_spans(mask: bytearray) -> list[tuple[int, int]]:
        return [match.span() for match in re.finditer(b"x+", mask)]

    masks = [bytearray(len(text)) for text in texts]
    for row, start, end, neighbours, first_neighbours in (
        _find_repeated_units(texts, "sentence") if min_words else []
    ):
        start = start - common_affix_length(neighbours[0], first_neighbours[0], -1)
        end = end + common_affix_length(neighbours[1], first_neighbours[1], 1)
        masks[row][start:end] = b"x" * (end - start)
    for text, mask in zip(texts, masks):
        for start, end in mask_to_spans(mask):
            if len(text[start:end].split()) < min_words:
                mask[start:end] = bytes(end - start)
    for row, start, end, *_ in _find_repeated_units(texts, unit):
        masks[row][start:end] = b"x" * (end - start)
    return [mask_to_spans(mask) for mask in masks]
