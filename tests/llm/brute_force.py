"""Brute-force reference implementations of the corpus operators, over lists of (id, text)."""

import hashlib
import math
import re
import statistics
import string
import struct
import zlib
from collections import Counter, defaultdict
from urllib.parse import unquote

import numpy as np
import xxhash

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
END = None


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lower(text):
    return (text or "").translate(TO_LOWER)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, width):
    """Return the sliding windows of a list. A non-empty list shorter than ``width`` is one window."""
    starts = range(max(len(items) - width + 1, bool(items)))
    return [tuple(items[i : i + width]) for i in starts]


def quality_measures(docs):
    for doc_id, text in docs:
        tokens = words(text)
        nonblank_lines = [line for line in (text or "").split("\n") if words(line)]
        ngram_counts = Counter(sliding_windows(tokens, 5))
        starts = [
            i
            for i, ngram in enumerate(sliding_windows(tokens, 5))
            if ngram_counts[ngram] > 1
        ]
        n_repeated = len({i + k for i in starts for k in range(5)})
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        counts = (
            len(tokens),
            len("".join(tokens)),
            n_symbols,
            len(nonblank_lines) - len(set(nonblank_lines)),
            n_repeated,
        )
        yield doc_id, *counts, len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)


def quality_scores(docs, trusted_ids, n_buckets=16_384, prior=10):
    """Yield each text's mean log ratio of trusted to raw probability over its hashed n-grams."""
    punctuation = re.escape(string.punctuation)

    def hash_ngrams(text):
        tokens = [
            t.encode()
            for t in re.findall(f"[^{punctuation} \t-\r]+|[{punctuation}]+", text or "")
        ]
        unigrams = [xxhash.xxh64_intdigest(token, 42) for token in tokens]
        bigrams = map(xxhash.xxh64_intdigest, tokens[1:], unigrams)
        return [ngram_hash % n_buckets for ngram_hash in (*unigrams, *bigrams)]

    hashed_docs = [(doc_id in trusted_ids, hash_ngrams(text)) for doc_id, text in docs]
    raw_counts = Counter(b for _, buckets in hashed_docs for b in buckets)
    trusted_counts = Counter(
        b for is_trusted, buckets in hashed_docs if is_trusted for b in buckets
    )
    trusted_fraction = trusted_counts.total() / max(raw_counts.total(), 1)
    ratios = {
        b: (trusted_counts[b] + prior) / (n * trusted_fraction + prior)
        for b, n in raw_counts.items()
    }
    normalizer = sum(n * ratios[b] for b, n in raw_counts.items()) / max(
        raw_counts.total(), 1
    )
    for _, buckets in hashed_docs:
        yield (
            statistics.fmean(math.log(ratios[b] / normalizer) for b in buckets)
            if buckets
            else None
        )


def token_counts(docs, tokenizer):
    for doc_id, text in docs:
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        yield doc_id, len((text or "").encode()), n, n > 1024


def round_trips(docs, tokenizer):
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        yield doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(
            decoded
        )


def contamination(docs, benchmark):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        for ngram in sliding_windows(tokenize(text), 13):
            items_by_ngram[ngram].add(item_id)
    widths = set(map(len, items_by_ngram))
    for doc_id, text in docs:
        tokens = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for width in widths:
            for i in range(len(tokens) - width + 1):
                if matched_ids := items_by_ngram.get(tuple(tokens[i : i + width])):
                    hit_positions.update(range(i, i + width))
                    item_ids |= matched_ids - {None}
        digest = sha256(",".join(sorted(map(str, item_ids))))
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
        yield doc_id, len(tokens), len(hit_positions), len(
            item_ids
        ), digest, is_contaminated


class Katz:
    """A dictionary-based Katz model that computes backoff weights by summing over seen words."""

    def __init__(self, texts, order, discount_cutoff=5):
        self.order, self.most = order, discount_cutoff
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.after[context[start:]][word] += 1
        self.spectra = [Counter() for _ in range(order)]
        for context, counts in self.after.items():
            self.spectra[len(context)].update(counts.values())
        self.fitted = {}

    def events(self, text):
        padded = [END] * (self.order - 1) + words(lower(text)) + [END]
        return [
            (ngram[:-1], ngram[-1]) for ngram in sliding_windows(padded, self.order)
        ]

    def discounted(self, count, spectrum):
        if count > self.most:
            return count
        log_points = [
            (math.log(r), math.log(spectrum[r]))
            for r in range(1, self.most + 2)
            if spectrum[r]
        ]
        slope = (
            statistics.linear_regression(*zip(*log_points)).slope
            if len(log_points) > 1
            else 0
        )
        for freqs in (spectrum, {r: r**slope for r in range(1, self.most + 2)}):
            correction = (
                (self.most + 1) * freqs[self.most + 1] / freqs[1] if freqs[1] else 1
            )
            turing_ratio = (count + 1) * freqs[count + 1] / (count * freqs[count])
            discount = (
                (turing_ratio - correction) / (1 - correction)
                if correction < 1 - 1e-9
                else 0
            )
            if 1e-9 < discount < 1 - 1e-9:
                return round(discount * count * 2**16) / 2**16
        return count - 0.5

    def probability(self, context, word):
        if context not in self.fitted:
            counts = self.after[context]
            spectrum = self.spectra[len(context)]
            total = counts.total() + all(count > self.most for count in counts.values())
            seen_probs = {
                w: self.discounted(count, spectrum) / total
                for w, count in counts.items()
            }
            lower_order_mass = (
                sum(self.probability(context[1:], w) for w in seen_probs)
                if context
                else 0
            )
            self.fitted[context] = seen_probs, (1 - sum(seen_probs.values())) / (
                1 - lower_order_mass
            )
        seen_probs, backoff_weight = self.fitted[context]
        if word in seen_probs:
            return seen_probs[word]
        return (
            backoff_weight * self.probability(context[1:], word)
            if context
            else backoff_weight
        )

    def scores(self, docs):
        unigrams = self.after[()]
        smoothed_total = unigrams.total() + 0.1 * (len(unigrams) + 1)
        for doc_id, text in docs:
            events = self.events(text)
            counts = [unigrams[word] for _, word in events]
            unigram_score = sum(
                math.log10((count + 0.1) / smoothed_total) for count in counts
            )
            score = sum(math.log10(self.probability(*event)) for event in events)
            yield doc_id, len(events), sum(map(bool, counts)), unigram_score, score


def base_pii_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        terms = (
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(reversed(extract_digits(match)))
        )
        return 12 <= len(extract_digits(match)) <= 19 and sum(terms) % 10 == 0

    recognizers = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(float, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in recognizers.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


def find_extra_pii_spans(text, recognizers, negative_cues):
    """Yield (kind, start, end) for validated matches of non-base recognizers scoring at least 0.5."""

    def luhn_sum(digits):
        return sum(
            sum(divmod(int(d) * (1 + i % 2), 10))
            for i, d in enumerate(reversed(digits))
        )

    def iban_to_int(iban):
        return int(
            "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
        )

    validators = {
        "card": lambda value: luhn_sum(re.findall("[0-9]", value)) % 10 == 0,
        "phone": bool,
        "iban": lambda value: iban_to_int(value.replace(" ", "")) % 97 == 1,
        "ssn": lambda value: all(map(int, value.split("-")))
        and not value.startswith(("666", "9")),
        "secret": lambda value: len(set(value)) > 9
        and re.match("(?i)(?=.*[0-9]).*[a-z]", value),
    }
    for recognizer in (recognizer for recognizer in recognizers if not recognizer.base):
        gaps = re.split(recognizer.pattern, text, flags=re.ASCII)
        for i, match in enumerate(re.finditer(recognizer.pattern, text, re.ASCII)):
            context = set(
                re.findall("[a-z]+", lower(f"{gaps[i][-40:]} {gaps[i + 1][:20]}"))
            )
            score = (
                recognizer.score
                + 0.35 * bool(context & {*recognizer.cues})
                - 0.3 * bool(context & {*negative_cues})
            )
            if validators[recognizer.kind](match[0]) and round(score, 2) >= 0.5:
                yield recognizer.kind, *match.span()


def base_pii(docs):
    for doc_id, text in docs:
        spans = base_pii_spans(text)
        counts = Counter(kind for kind, _, _ in spans)
        digest = sha256(",".join("{}:{}:{}".format(*span) for span in spans))
        yield doc_id, counts["email"], counts["ip"], counts["card"], counts[
            "phone"
        ], digest


def remove_repeated_lines(docs):
    """Yield each document's ID, line count, dropped line count and deduplicated text."""

    def normalize(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    first_doc_ids = {}
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        for line in (text or "").split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        deduped_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_ids[normalize(line)] == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(deduped_lines), "\n".join(
            deduped_lines
        )


def simhash(text):
    shingles = [
        " ".join(ngram).encode() for ngram in sliding_windows(words(lower(text)), 3)
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(fingerprints, radius):
    """Map each fingerprint to the smallest one in its connected component.

    Two fingerprints are adjacent if their Hamming distance is at most ``radius``.
    """
    components, unvisited = {}, set(fingerprints)
    while unvisited:
        members = [min(unvisited)]
        unvisited.remove(members[0])
        for node in members:
            neighbors = {
                other
                for other in unvisited
                if ((node ^ other) % 2**64).bit_count() <= radius
            }
            unvisited -= neighbors
            members.extend(neighbors)
        components.update(dict.fromkeys(members, members[0]))
    return components


def near_duplicates(docs):
    fingerprints = [simhash(text) for _, text in docs]
    components = find_connected_components(fingerprints, 2)
    ids_by_component = defaultdict(set)
    for (doc_id, _), fingerprint in zip(docs, fingerprints):
        ids_by_component[components[fingerprint]] |= {doc_id} - {None}
    for (doc_id, _), fingerprint in zip(docs, fingerprints):
        yield doc_id, f"{fingerprint:016x}", min(
            ids_by_component[components[fingerprint]], default=None
        )


def match_url_rules(pages, rules):
    """Yield each page's ID, host and path, with the name and verdict of its longest matching rule."""
    for page_id, url in pages:
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, tail = host_and_path.partition("/")
        host, path = lower(host), slash + tail
        matches = [
            (rule.host + rule.path, rule.verdict)
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        yield page_id, host, path, *max(
            matches, key=lambda match: len(match[0]), default=(None, None)
        )


def url_verdict(url, vocabulary):
    """Return "block" or "allow" for a URL by checking every vocabulary term at every offset."""
    text = f" {unquote(url or '').lower()} "

    def contains_term(term):
        starts = (i for i in range(len(text)) if text.startswith(term, i))
        return any(
            not text[i - 1].isalpha() and not text[i + len(term)].isalpha()
            for i in starts
        )

    score = sum(
        weight for term, weight in vocabulary.soft.items() if contains_term(term)
    )
    return (
        "block"
        if any(map(contains_term, vocabulary.strict)) or score >= vocabulary.limit
        else "allow"
    )


def assign_shards(docs, n_shards, n_slots=8192):
    """Yield each document's ID, size, CRC, shard and position, assigning the largest slots first."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    group_bytes = {
        data: n * (len(data) + 8) for data, n in Counter(d for _, d in rows).items()
    }
    slots = defaultdict(list)
    for doc_id, data in rows:
        doc_hash = xxhash.xxh64_intdigest(
            struct.pack("<Q", xxhash.xxh64_intdigest(data, 42)), 42
        )
        if doc_id is not None and 2 * n_shards * group_bytes[data] > sum(
            group_bytes.values()
        ):
            doc_hash = xxhash.xxh64_intdigest(struct.pack("<q", doc_id), doc_hash)
        slots[doc_hash % n_slots].append(
            (doc_id is not None, doc_id, zlib.crc32(data), len(data) + 8)
        )
    loads, shards = [0] * n_shards, defaultdict(list)
    for size, slot in sorted(
        ((sum(r[3] for r in slot_rows), s) for s, slot_rows in slots.items())
    )[::-1]:
        least_loaded_shard = loads.index(min(loads))
        loads[least_loaded_shard] += size
        shards[least_loaded_shard] += [(slot, *row) for row in slots[slot]]
    for shard, shard_rows in shards.items():
        for position, (_, _, doc_id, crc, size) in enumerate(sorted(shard_rows)):
            yield doc_id, size, crc, shard, position


def leaf(record):
    values = (None if value is None else str(value) for value in record)
    return sha256(
        "".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values)
    )


def merkle_tree(leaves, fanout):
    """Return the root digest and each leaf's proof: its left and right siblings at every level."""
    level, proofs, span = list(leaves), [[] for _ in leaves], 1
    while len(level) > 1:
        groups = [level[i : i + fanout] for i in range(0, len(level), fanout)]
        for i, proof in enumerate(proofs):
            parent, slot = divmod(i // span, fanout)
            proof.append(
                ("".join(groups[parent][:slot]), "".join(groups[parent][slot + 1 :]))
            )
        level, span = [sha256("".join(group)) for group in groups], span * fanout
    return level[0], proofs


def manifest(records, fanout=2):
    """Yield each (id, source, lang, n_chars, text) record with its leaf, subroot, root and proof."""
    by_lang = defaultdict(list)
    for record in sorted(records, key=lambda r: (r[0] is not None, r[0], leaf(r))):
        by_lang[record[2]].append(record)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [merkle_tree(list(map(leaf, by_lang[lang])), fanout) for lang in langs]
    root, subroot_proofs = (
        merkle_tree([subroot for subroot, _ in trees], fanout) if trees else (None, [])
    )
    for lang, (subroot, proofs), subroot_proof in zip(langs, trees, subroot_proofs):
        for record, proof in zip(by_lang[lang], proofs):
            yield record, leaf(record), subroot, root, proof + subroot_proof


def collocations(texts, top=2000, min_count=100, max_words=5, absorb_percent=100):
    """Yield the ranked collocations in (lang, text) pairs by counting every phrase."""
    counts_by_lang = defaultdict(Counter)
    for lang, text in texts:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            tokens = words(segment)
            for width in range(1, min(max_words, len(tokens)) + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    sliding_windows(tokens, width)
                )
    for lang, counts in counts_by_lang.items():
        n_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        absorbed = {
            subphrase
            for phrase in candidates
            for width in range(2, len(phrase))
            for subphrase in sliding_windows(phrase, width)
            if 100 * counts[phrase] >= absorb_percent * counts[subphrase]
        }
        rows = []
        for phrase in candidates - absorbed:
            splits = [
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            ]
            score, _, *split_counts = min(
                (1000 * counts[phrase] * n_words // (x * y), k, x, y)
                for k, x, y in splits
            )
            rows.append(
                (" ".join(phrase), counts[phrase], *split_counts, n_words, score)
            )
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(rows[:top], 1))
