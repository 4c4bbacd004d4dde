"""Brute-force reference implementations of the operators, written for clarity over speed."""

import re
from collections import Counter
from itertools import combinations

from xxhash import xxh64_intdigest

from roadtoll.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from roadtoll.llm.licenses import BLOCK_DELIMITER
from tests.llm.corpus import split_words

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def remove_duplicate_passages(rows, ngram_size):
    """Yield each row's ID, word count, removed word count and remaining words."""

    def get_ngrams(words):
        return [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]

    counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            i for i, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed_indices = {
            i + offset for i in duplicate_starts for offset in range(ngram_size)
        }
        yield doc_id, len(words), len(removed_indices), [
            w for i, w in enumerate(words) if i not in removed_indices
        ]


def fingerprint(text):
    """Compute the unsigned 64-bit SimHash fingerprint one bit at a time."""
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def linked_values(fingerprints, max_distance):
    """Map each fingerprint to the smallest in its component, using all-pairs Hamming distance."""
    edges = (
        p
        for p in combinations(fingerprints, 2)
        if ((p[0] ^ p[1]) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def simhash_groups(rows):
    """Return each row's ID, unsigned fingerprint and the smallest ID in its near-duplicate group."""
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    group_by_fingerprint = linked_values({value for _, value in doc_fingerprints}, 3)
    min_id_by_group = {}
    for doc_id, value in sorted(row for row in doc_fingerprints if row[0] is not None):
        min_id_by_group.setdefault(group_by_fingerprint[value], doc_id)
    return [
        (doc_id, value, min_id_by_group.get(group_by_fingerprint[value]))
        for doc_id, value in doc_fingerprints
    ]


def _tokenize_license(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lowered)


def find_licenses(text, templates=LICENSE_TEMPLATES, threshold=0.9):
    """Return a text's word count, license phrase mentions and license template matches."""
    words = _tokenize_license(text or "")
    mentions = [
        (i, label)
        for label, phrase in (
            (label, _tokenize_license(phrase)) for label, phrase in LICENSE_PHRASES
        )
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    ]
    tokenized_templates = [
        (label, set(_tokenize_license(template_text)))
        for label, template_text in templates
    ]
    matches = [
        (block_index, template_index, label, containment)
        for block_index, block_tokens in enumerate(
            map(_tokenize_license, re.split(BLOCK_DELIMITER, text or ""))
        )
        for template_index, (label, template_tokens) in enumerate(tokenized_templates)
        if (
            containment := len(template_tokens.intersection(block_tokens))
            / len(template_tokens)
        )
        >= threshold
    ]
    return len(words), sorted(mentions), matches


def quality_measures(text):
    """Compute a text's quality metrics in ``MEASURES`` order."""
    words = split_words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )
