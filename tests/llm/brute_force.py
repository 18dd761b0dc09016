"""Pure-Python reference implementations of the exact operators, mostly over (doc_id, text) rows."""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import accumulate, combinations

import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carestrata.llm.queries import ALIGNED_TOKENIZERS, get_tokenizer_path
from tests.llm.corpora import lowered, sha256


def _max_id(ids):
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


def group_exact_duplicates(rows):
    """Return (doc_id, keep_id, group_size) for each row."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowered(text)].append(doc_id)
    return [
        (doc_id, _max_id(ids), len(ids)) for ids in groups.values() for doc_id in ids
    ]


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def similar_rows(sets, threshold):
    """Return the Jaccard similarity of each pair of row indices that meets the threshold."""
    min_similarity = Fraction(str(threshold))
    overlaps = (
        (i, j, len(sets[i] & sets[j])) for i, j in combinations(range(len(sets)), 2)
    )
    scores = {
        (i, j): Fraction(shared, len(sets[i]) + len(sets[j]) - shared)
        for i, j, shared in overlaps
        if shared
    }
    return {
        pair: similarity
        for pair, similarity in scores.items()
        if similarity >= min_similarity
    }


def find_component_ids(ids, edges):
    """Return the minimum id in each row's connected component, given edges between row indices."""
    components = [{n} for n in range(len(ids))]
    for i, j in edges:
        if components[i] is not components[j]:
            merged = components[i] | components[j]
            for n in merged:
                components[n] = merged
    return [
        min((ids[n] for n in component if ids[n] is not None), default=None)
        for component in components
    ]


def jaccard_components(rows, width, threshold):
    """Return (doc_id, shingle count, component id) for each row."""
    sets = [shingles(text, width) for _, text in rows]
    component_ids = find_component_ids(
        [doc_id for doc_id, _ in rows], similar_rows(sets, threshold)
    )
    return [
        (row[0], len(shingle_set), component)
        for row, shingle_set, component in zip(rows, sets, component_ids)
    ]


def measure_contamination(rows, items, width=10, slop=0):
    """Yield (doc_id, word count, matched word count, matched benchmark item ids) for each row."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))

    windows = defaultdict(list)
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - width + 1, bool(words))):
            windows[words[i]].append((item_id, words[i : i + width]))
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_items = set()
        for start, word in enumerate(words):
            for item_id, window in windows.get(word, ()):
                lookahead = enumerate(words[start : start + len(window) + slop], start)
                positions = [
                    next((pos for pos, token in lookahead if token == target), None)
                    for target in window
                ]
                if None not in positions:
                    matched_positions.update(range(start, positions[-1] + 1))
                    matched_items.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(matched_items - {None})


def deduplicate_lines(rows, min_length=20, min_documents=3):
    """Yield (doc_id, deduplicated text, line count, dropped line count) for each row."""

    def normalize(line):
        return lowered(line.strip(" \t\n\v\f\r"))

    ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            ids_by_line[normalize(line)].add(doc_id)
    keep_ids = {
        k: _max_id(ids)
        for k, ids in ids_by_line.items()
        if len(k) >= min_length and len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if keep_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def simhash(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    ngrams = [
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(ngram.encode(), 42):064b}" for ngram in ngrams]
    return sum(
        (2 * column.count("1") > len(hashes)) << 63 - position
        for position, column in enumerate(zip(*hashes))
    )


def find_hamming_pairs(fingerprints, radius):
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def simhash_components(rows, width, radius):
    """Return (doc_id, hex fingerprint, component id) for each row."""
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [simhash(text, width) for _, text in rows]
    component_ids = find_component_ids(ids, find_hamming_pairs(fingerprints, radius))
    return list(
        zip(ids, (f"{fingerprint:016x}" for fingerprint in fingerprints), component_ids)
    )


def merkle_leaf(row):
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes, arity):
    """Return the Merkle root and each leaf's inclusion proof, as (left siblings, right siblings) per level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // span, arity)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, span = [sha256("".join(group)) for group in groups], span * arity
    return nodes[0], proofs


def build_merkle_entries(rows, arity=16):
    """Yield (row, leaf, subroot, root, proof) for each row. A row's first two fields must be its id and source."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], merkle_leaf(row))
    ):
        groups[row[1]].append(row)
    sources = sorted(
        groups, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        build_merkle_tree(list(map(merkle_leaf, groups[source])), arity)
        for source in sources
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    for source, (subroot, proofs), subroot_proof in zip(sources, trees, subroot_proofs):
        for row, proof in zip(groups[source], proofs):
            yield row, merkle_leaf(row), subroot, root, proof + subroot_proof


def compute_root_from_proof(node, proof):
    for left_siblings, right_siblings in proof:
        node = sha256(left_siblings + node + right_siblings)
    return node


@cache
def _load_alignment_tokenizers():
    a_path, b_path = (get_tokenizer_path(name=name) for name in ALIGNED_TOKENIZERS)
    a_tokenizer = Tokenizer.from_file(a_path)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=b_path)


def align_tokens(text):
    """Encode the whole text with both tokenizers and return the two token counts, alignment groups and links."""
    a_tokenizer, b_tokenizer = _load_alignment_tokenizers()
    encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    pieces = [
        b_tokenizer.id_to_piece(token_id).replace("\u2581", " ") for token_id in b_ids
    ]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.encode()
        )
        for piece in pieces
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return 0, 0, [], []
    a_ids, a_ends, b_ends = encoding.ids, *(
        list(accumulate(map(len, side))) for side in (encoding.tokens, b_bytes)
    )
    shared_boundaries = sorted(set(a_ends) & set(b_ends))
    groups = defaultdict(lambda: ([], []))
    for side, tokens in enumerate((zip(a_ids, a_ends), zip(b_ids, b_ends))):
        for token_id, end in tokens:
            groups[bisect_left(shared_boundaries, end)][side].append(token_id)
    links = [
        (a_id, b_id)
        for a_id, start, end in zip(a_ids, [0, *a_ends], a_ends)
        for b_id in b_ids[bisect_right(b_ends, start) : bisect_left(b_ends, end) + 1]
    ]
    return len(a_ids), len(b_ids), list(groups.values()), links


def serialize_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def alignment_scores(rows):
    """Yield the doc_id, six alignment counts and serialized groups for each row."""
    aligned = [align_tokens(text) for _, text in rows]
    doc_freq = Counter(pair for *_, links in aligned for pair in set(links))
    max_doc_freq = Counter()
    for (a_id, _), count in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)
    for (doc_id, _), (n_a, n_b, groups, links) in zip(rows, aligned):
        n_best = sum(doc_freq[pair] == max_doc_freq[pair[0]] for pair in links)
        yield doc_id, n_a, n_b, len(groups), len(links), n_best, sum(
            map(doc_freq.get, links)
        ), serialize_groups(groups)


def language_scores(training, texts):
    """Train on (language, text) pairs, then yield the predicted language and its score for each text."""

    def tokenize(text):
        return re.findall(r"[^\W\d_]+", text.lower())

    def extract_features(word, length):
        padded = f" {word} " if length > 1 else word
        return (
            [padded[i : i + length] for i in range(len(padded) - length + 1)]
            if length
            else [word]
        )

    counts = [defaultdict(Counter) for _ in range(5)]
    for (lang, word), count in Counter(
        (lang, word) for lang, text in training for word in tokenize(text)
    ).items():
        for length, languages in enumerate(counts):
            for feature in extract_features(word, length):
                languages[lang][feature] += count
    totals = [
        {lang: freqs.total() for lang, freqs in languages.items()}
        for languages in counts
    ]
    floors = [
        min(min(freqs.values()) / freqs.total() for freqs in languages.values()) / 10
        for languages in counts
    ]

    @cache
    def score_word(word, lang):
        for n in (0, 4, 3, 2, 1):
            if known := [
                f
                for f in extract_features(word, n)
                if any(f in freqs for freqs in counts[n].values())
            ]:
                probs = (
                    counts[n][lang][f] / totals[n][lang] or floors[n] for f in known
                )
                return sum(math.log(prob / floors[n]) for prob in probs) / len(known)
        return 0

    for words in map(tokenize, texts):
        odds = {
            lang: math.exp(sum(score_word(w, lang) for w in words) / len(words))
            for lang in counts[0]
            if words
        }
        yield (
            (max(odds, key=odds.get), max(odds.values()) / sum(odds.values()))
            if odds
            else ("und", 0)
        )
