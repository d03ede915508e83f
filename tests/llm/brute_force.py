"""Brute-force reference implementations of the operators in plain Python."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def simhash(text, shingle_words=4):
    tokens = words(lower(text))
    starts = range(max(len(tokens) - shingle_words + 1, 1)) if tokens else ()
    shingles = (" ".join(tokens[start : start + shingle_words]) for start in starts)
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def near_groups(fingerprints, max_distance):
    """Map each key to its component, linking fingerprints within the given Hamming distance."""
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (a, b)
        for (a, fp_a), (b, fp_b) in pairs
        if (fp_a ^ fp_b).bit_count() <= max_distance
    ]
    return components(fingerprints, edges)


def find_repeated_word_positions(texts, window):
    """Return the word positions covered by repeated n-grams, as two lists with a set per text.

    The first list covers every occurrence; the second skips each n-gram's first occurrence.
    """
    ngram_index = defaultdict(list)
    for doc_id, tokens in enumerate(map(words, texts)):
        for start in range(len(tokens) - window + 1):
            ngram_index[tuple(tokens[start : start + window])].append((doc_id, start))
    all_repeats = [set() for _ in texts]
    later_repeats = [set() for _ in texts]
    for occurrences in ngram_index.values():
        for i, (doc_id, start) in enumerate(
            occurrences if len(occurrences) > 1 else ()
        ):
            all_repeats[doc_id].update(range(start, start + window))
            later_repeats[doc_id].update(range(start, start + window) if i else ())
    return all_repeats, later_repeats


def top_k(queries, vectors, k):
    """Return ``(query_id, rank, vec_id, score)`` for each query's top k vectors by dot product.

    Both inputs map ids to vectors. A vector with the same id as the query is excluded.
    """
    result = []
    for query_id, query in queries.items():
        scores = {
            key: sum(a * b for a, b in zip(query, vector))
            for key, vector in vectors.items()
        }
        top_ids = sorted(
            set(vectors) - {query_id}, key=lambda key: (-scores[key], key)
        )[:k]
        result += [
            (query_id, rank, key, scores[key]) for rank, key in enumerate(top_ids, 1)
        ]
    return sorted(result)


def compute_source_targets(sizes, weights, total, max_repeats):
    """Allocate ``total`` by weight, iteratively capping sources and redistributing the excess."""
    targets, uncapped = {}, dict(weights)
    while uncapped:
        scale = (total - sum(targets.values())) / sum(uncapped.values())
        capped = [
            source
            for source in uncapped
            if uncapped[source] * scale > max_repeats * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * scale for source, weight in uncapped.items()
            }
        targets |= {source: max_repeats * sizes[source] for source in capped}
        uncapped = {
            source: weight
            for source, weight in uncapped.items()
            if source not in capped
        }
    return targets


def remove_template_lines(texts, min_documents, keep_originals=True):
    """Remove recurring lines, using a two-token prefix and a similarity threshold of 0.65."""

    def parse_line(line):
        tokens = tuple(
            "<*>" if re.search("[0-9]", token) else token for token in words(line)
        )
        if tokens.count("<*>") > 2 * (len(tokens) - tokens.count("<*>")):
            tokens = tuple(words(line))
        return (*(token == "<*>" for token in tokens), *tokens[:2]), tokens

    texts, leaves = [text or "" for text in texts], defaultdict(set)
    for text in texts:
        for leaf, tokens in map(parse_line, filter(words, text.split("\n"))):
            leaves[leaf].add((texts.index(text), tokens))

    # Lines from min_documents distinct texts form a template if enough token positions all match.
    first_doc_ids = {}
    for leaf, members in leaves.items():
        n_tokens = leaf.count(False)
        n_variables = leaf.count(True)
        for group in combinations(members, min_documents):
            doc_ids, lines = zip(*group)
            n_constant = (
                sum(len(set(column)) == 1 for column in zip(*lines)) - n_variables
            )
            if len(set(doc_ids)) == min_documents and 100 * n_constant >= 65 * n_tokens:
                for tokens in lines:
                    first_doc_ids[tokens] = min(
                        first_doc_ids.get(tokens, math.inf), *doc_ids
                    )

    results = []
    for doc_id, lines in enumerate(text.split("\n") for text in texts):
        content = [line for line in lines if parse_line(line)[1] not in first_doc_ids]
        first_seen = [
            line for line in lines if first_doc_ids.get(parse_line(line)[1]) == doc_id
        ]
        is_original = keep_originals and len("".join(first_seen).encode()) > len(
            "".join(content).encode()
        )
        retained_lines = {*content, *first_seen} if is_original else set(content)
        results.append("\n".join(line for line in lines if line in retained_lines))
    return results


def cross_entropies(texts, is_target, min_word_share, prior):
    """Return each text's bits per token under the target and background bigram models."""
    target_texts = [text for text, in_target in zip(texts, is_target) if in_target]
    word_counts = Counter(word for text in target_texts for word in words(lower(text)))
    vocab = {
        word
        for word, n in word_counts.items()
        if n >= max(min_word_share * word_counts.total(), 2)
    }

    def get_bigrams(text):
        tokens = [word if word in vocab else "<unknown>" for word in words(lower(text))]
        return list(pairwise(["<end>", *tokens, "<end>"])) if tokens else []

    n_target_bigrams = sum(len(get_bigrams(text)) for text in target_texts)

    def train_model(corpus):
        bigrams = Counter(bigram for text in corpus for bigram in get_bigrams(text))
        unigrams = Counter(token for _, token in bigrams.elements())
        total = bigrams.total()

        def cross_entropy(text, n_held_out):
            def adjust_count(n):
                return max(n - n_held_out, 0) * n_target_bigrams / total

            def probability(u, v):
                p_unigram = (adjust_count(unigrams[v]) + 1) / (
                    adjust_count(total) + len(vocab) + 2
                )
                return (adjust_count(bigrams[u, v]) + prior * p_unigram) / (
                    adjust_count(unigrams[u]) + prior
                )

            losses = [-math.log2(probability(*bigram)) for bigram in get_bigrams(text)]
            return sum(losses) / len(losses) if losses else None

        return cross_entropy

    target_lm = train_model(target_texts)
    background_lm = train_model(texts)
    return [
        (target_lm(text, in_target), background_lm(text, 1))
        for text, in_target in zip(texts, is_target)
    ]
