"""Text operators against brute force, round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fillsight.llm import (chat, decontamination, fingerprints, language_model, licenses, near_duplicates, packing, quality,
                           token_counts, toxicity)
from fillsight.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, score string, component_id int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, words: int) -> str:
    pool = ["the", "of", "and", "to", "in"] * 4 + [f"w{rng.randrange(3000)}" for _ in range(40)]
    return " ".join(rng.choice(pool) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, edited copies, nulls, empty, one-word, very long and odd ones."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(6, 120)) for _ in range(60)]
    for base in texts[:12]:
        words = base.split()
        for _ in range(3):
            edited = list(words)
            edited[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(edited))
        texts.append(base.upper())
    texts += [None, "", "   \n\t", "one", "one", "a b c", "A b C", "漢字 é 　 x", "x" * 50_000, prose(rng, 20_000), "\x00 \x00"]
    # Made up: scraped text that holds the vocabulary's separator token.
    texts += ["one<|endoftext|>two", "a b \n <|endoftext|>\n\n <|endoftext|> c  <|endoftext|>", "漢\u3000<|endoftext|> \u3000x"]
    return [(i * 7, text, "en", "clash", 3) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def low(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")


def test_parity_bitmaps_never_overstate_differences():
    random_sets = np.random.default_rng(3)
    for size in (0, 1, 40, 900, 5000):
        pool = random_sets.integers(0, 1 << 63, 2 * size + 1, dtype=np.uint64)
        a, b = np.unique(pool[:size + size // 2]), np.unique(pool[size // 2:])
        bits = near_duplicates.parity_bitmap(a) ^ near_duplicates.parity_bitmap(b)
        assert int(np.bitwise_count(bits.view(np.uint64)).sum()) <= len(np.setxor1d(a, b))
        assert not (near_duplicates.parity_bitmap(a) ^ near_duplicates.parity_bitmap(a[::-1])).any()


def test_near_duplicates_match_all_pairs(spark, rows, documents, empty):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall(low(text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    component = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert len(linked) > 30
    for _ in sets:
        for a, b in linked:
            component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(spark, documents).collect()}
    assert {i: r.component_id for i, r in found.items()} == component
    assert all(r.n_shingles == len(sets[i]) and r.kept == (component[i] == i) for i, r in found.items())
    kept = near_duplicates.distinct_documents(spark, documents)
    assert kept.columns == documents.columns and kept.count() == len(set(component.values()))
    assert near_duplicates.near_duplicates(spark, empty).count() == 0


def test_long_words_do_not_share_a_hash(spark):
    """Made-up words after the Thue-Morse sequence: any sum of powers modulo 2 ** 64 takes both for one."""
    sequence = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    swapped = sequence.translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(1, f"{sequence} {sequence}"), (2, f"{swapped} {swapped}"), (3, f"{sequence.upper()} {sequence}")],
                                 "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(spark, docs).collect()}
    assert found == {1: 1, 2: 2, 3: 1}


def test_rows_without_id_are_kept(spark):
    odd = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id bigint, text string")
    found = near_duplicates.near_duplicates(spark, odd).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True), (1, 1, True), (1, 1, True)]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80), (None, 3)], "a bigint, b bigint")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {80: 80, 90: 80}


def test_language_model_counts_and_beats_unigrams(spark, rows, documents, empty):
    held_out, tuning = F.col("doc_id") % 5 == 1, F.col("doc_id") % 5 == 2
    found = {r.doc_id: r for r in language_model.language_scores(spark, documents, held_out, tuning).collect()}
    tokens = {i: [*WORD.findall(low(text)), None] for i, text, *_ in rows}
    counts = Counter(token for i, own in tokens.items() if i % 5 != 1 for token in own)
    n = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[token] + 1) / (n + len(counts) + 1)) for token in own)
        assert found[i].base_score == pytest.approx(base) and found[i].train_tokens == n
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(counts[token] > 0 for token in own))
        assert found[i].held_out == (i % 5 == 1)
    assert sum(r.score for r in found.values()) > sum(r.base_score for r in found.values())
    assert language_model.language_scores(spark, empty, held_out, tuning).count() == 0


def test_interpolated_probabilities_add_up():
    rng = np.random.default_rng(3)
    table = rng.integers(0, 5, (9, 9))
    table[4] = 0
    model = language_model.Model(int(table.sum()), 9, np.full((65, 3), 1 / 3))
    before, word = (side.ravel() for side in np.indices(table.shape))
    counts = table.ravel(), table.sum(1)[before], table.sum(0)[word]
    model.learn(*counts, rng.integers(1, 5, table.size))
    after = model.probability(*counts).reshape(table.shape)
    unseen = model.probability(np.zeros(9), table.sum(1), np.zeros(9))
    assert np.allclose(after.sum(axis=1) + unseen, 1) and (after > 0).all()


def test_pairs_of_rarer_words_are_learned(spark):
    rng = random.Random(8)
    follower = {f"a{i}": f"b{(i * 7) % 900}" for i in range(900)}
    texts = [" ".join(f"{a} {follower[a]}" for a in rng.choices(list(follower), k=60)) for _ in range(300)]
    a = rng.choices(list(follower), k=60)
    texts += [" ".join(f"{w} {follower[w]}" for w in a), " ".join(f"{w} {follower[v]}" for w, v in zip(a, a[1:] + a[:1]))]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = language_model.language_scores(spark, documents, F.col("doc_id") >= 300, F.col("doc_id") % 5 == 2)
    known, swapped = (r.score for r in found.where("doc_id >= 300").orderBy("doc_id").collect())
    assert known > swapped + 120  # the same words: 60 learned pairs against 60 unseen ones


def test_common_licences_are_recognised(spark):
    texts = {
        "BSD-3-Clause": "# SPDX-License-Identifier: BSD-3-Clause\nimport os",
        "GPL-2.0": "/* SPDX-License-Identifier: GPL-2.0 */\nint x;",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL "
                   "was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Unlicense": "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it.",
        "AGPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU "
                             "Affero General Public License as published by\nthe Free Software Foundation, either version 3 of "
                             "the License, or\n(at your option) any later version.",
        "ISC": "Copyright (c) 2020 A. Name\n\nPermission to use, copy, modify, and/or distribute this software for any\npurpose "
               "with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice "
               "appear in all copies.",
    }
    documents = spark.createDataFrame(list(enumerate(texts.values())), "doc_id bigint, text string")
    found = [(r.doc_id, r.license) for r in licenses.document_licenses(documents).collect()]
    assert sorted(found) == list(enumerate(texts))


def test_spdx_expressions_are_read_whole(spark):
    texts = {
        "SPDX-License-Identifier: MIT OR Apache-2.0": {"MIT", "Apache-2.0"},
        "/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */": {"GPL-2.0"},
        "# spdx-license-identifier: (gpl-2.0-only OR BSD-2-Clause) and (LGPL-2.1+)": {"GPL-2.0-only", "BSD-2-Clause", "LGPL-2.1-or-later"},
        "SPDX-License-Identifier: Zlib\nWe do not use\nMIT": set(),
        "SPDX-License-Identifier: ISC.\nSPDX-License-Identifier: ISC": {"ISC"},
        "SPDX-License-Identifier: CC0-1.0 text\nReleased under the MIT License.": {"CC0-1.0", "MIT"},
        "SPDX-License-Identifier: MIT" + " OR MIT" * 50_000 + "(" * 50_000: {"MIT"},
        "SPDX-License-Identifier:": set(),
    }
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = sorted((r.doc_id, r.license) for r in licenses.document_licenses(documents).collect())
    assert found == [(n, name) for n, names in enumerate(texts.values()) for name in sorted(names)]


def test_packing_round_trip(rows, documents, empty):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text, *_ in rows}
    pieces = packing.packed_sequences(documents, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    documents_seen, sequences = defaultdict(int), defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.doc_id, piece.start)):
        own = ids[piece.doc_id][piece.start:piece.start + piece.length]
        assert piece.start == documents_seen[piece.doc_id] and piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        documents_seen[piece.doc_id] += piece.length
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert documents_seen == {i: len(own) for i, own in ids.items()}
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0  # no padding: full, or a power of two
    assert packing.packed_sequences(empty, os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


def test_token_counts_match_the_unigram_tokenizer(rows, documents, empty):
    import sentencepiece
    from tokenizers import Tokenizer, models
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not model.is_control(i)]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, True))
    found = {r.doc_id: r.n_tokens for r in token_counts.token_counts(documents, file).collect()}
    for i, text, *_ in rows:
        if len(text or "") < 40_000:
            assert found[i] == (len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids) if text else 0), text
    assert token_counts.token_counts(empty, file).count() == 0


def test_decontamination_finds_whole_items_only(spark, documents, empty):
    rng = random.Random(9)
    # Made-up test items: a question of two sentences and a short answer.
    items = [(k, ". ".join(" ".join(f"q{rng.randrange(9000)}" for _ in range(12)) for _ in range(2)) + ". It is so.") for k in range(30)]
    benchmark = spark.createDataFrame([*items, (98, None), (99, ""), (None, "x y")], "item_id bigint, text string")
    texts = [(k, prose(rng, 150) + " " + items[k][1].upper() + " " + prose(rng, 150)) for k in range(10)]
    texts += [(100 + k, prose(rng, 60) + " " + items[k][1][:40]) for k in range(10)]
    leaky = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = decontamination.contaminated_documents(leaky, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in range(10)]
    assert decontamination.uncontaminated_documents(leaky, benchmark).count() == 10
    assert decontamination.contaminated_documents(documents, benchmark).count() == 0
    assert decontamination.contaminated_documents(documents, benchmark.limit(0)).count() == 0
    assert decontamination.uncontaminated_documents(empty, benchmark).columns == empty.columns


def test_decontamination_reads_text_without_spaces(spark):
    rng = random.Random(4)
    # Made-up strings of Chinese characters, Thai letters and full-width marks.
    run = lambda first, size: "".join(chr(first + rng.randrange(40 if first < 0x1000 else 3000)) for _ in range(size))
    items = [(k, f"{run(first, 30)}，{run(first, 20)}？{run(first, 8)}。") for k, first in enumerate([0x4E00] * 5 + [0x0E01] * 5)]
    items.append((10, run(0x4E00, 24)))
    texts = [(k, run(0x4E00, 400) + text + run(0x4E00, 400)) for k, text in items]
    texts += [(100 + k, run(0x4E00, 400) + text[:20]) for k, text in items[:5]] + [(200, run(0x4E00, 5000)), (201, "字"), (202, "a字b")]
    tables = [spark.createDataFrame(rows, schema) for rows, schema in ((texts, "doc_id bigint, text string"), (items, "item_id bigint, text string"))]
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contaminated_documents(*tables).collect()) == [(k, k) for k in range(11)]


def test_terms_of_mixed_scripts():
    def terms(*texts):
        words, bounds = decontamination.row_terms(pa.array(texts, pa.string()))
        return [words[start:end].tolist() for start, end in zip(bounds, bounds[1:])]

    one, two, three, first, second, latin = (own[0] for own in terms("漢", "漢字", "字仮", "ab", "é", "“x”"))
    assert terms("ab漢字仮é", "漢", None, "漢。字仮", "ab—é", "x") == [[first, two, three, second], [one], [], [one, three], [first, second], [latin]]


def test_classifiers_on_held_out_documents(spark, documents, empty):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        bad, toxic = i % 5 == 0, i % 3 == 0
        lines = [prose(rng, 14) + "." for _ in range(5)]
        if toxic:  # made-up insult
            lines[rng.randrange(5)] += " you grubnak fool grubnak"
        if bad:
            lines[1:] = [" | ".join(line.upper().split()) + " |" for line in lines[1:]]
        rows.append((i, "\n".join(lines), int(not bad), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int")
    labels = table.select("doc_id", "quality", "toxic")
    usable = F.col("doc_id") % 4 != 1
    for module, name, make in ((quality, "quality", quality.quality_scores), (toxicity, "toxic", toxicity.toxicity_scores)):
        model = module.train(table, labels, usable)
        scored = make(table, model).join(labels, "doc_id").where(~usable)
        assert scored.where(F.col("predicted") == F.col(name)).count() >= 0.97 * scored.count()
        odd = make(documents, model)
        assert odd.where("score BETWEEN 0 AND 1").count() == documents.count()
        untrained = module.train(empty, labels, usable)
        assert make(documents, untrained).where("score BETWEEN 0 AND 1").count() == documents.count()


def test_line_field_marginals_match_enumeration():
    rng = np.random.default_rng(4)
    field = quality.LineField(rng.normal(size=3), rng.normal(size=(2, 2)), 0.5)
    inputs, bounds = rng.normal(size=(9, 3)), np.array([0, 4, 4, 5, 9])
    got = field.good_lines(inputs, bounds)
    for start, end in zip(bounds, bounds[1:]):
        weight = np.zeros((end - start, 2))
        for states in np.ndindex(*[2] * (end - start)):
            score = sum(state * float(own) for state, own in zip(states, inputs[start:end] @ field.weights))
            score += sum(field.steps[a, b] for a, b in zip(states, states[1:]))
            for line, state in enumerate(states):
                weight[line, state] += np.exp(score)
        assert np.allclose(got[start:end], weight[:, 1] / weight.sum(1)) if end > start else True


def test_fingerprints_and_similar_pairs(spark, rows, documents, empty):
    own = {r.doc_id: r for r in fingerprints.fingerprinted(documents).collect()}
    by_text = defaultdict(set)
    for i, text, *_ in rows:
        by_text[text or ""].add(own[i].fingerprint)
    assert all(len(found) == 1 for found in by_text.values())
    sets = {r.fingerprint: set(r.signatures) for r in own.values() if r.signatures}
    want = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b])}
    assert want and {(r.a, r.b) for r in fingerprints.similar_documents(documents).collect()} == want
    assert fingerprints.similar_documents(empty).count() == 0


def test_licenses(spark, documents):
    import textwrap
    notices = dict(reversed(licenses.RULES))
    texts = ["Some text.\n\n" + textwrap.fill(" ".join(notices[name]), 60) for name in ("BSD-2-Clause", "BSD-3-Clause")]
    texts += ["junk ### line\nReleased under the MIT License.\nmore", "The MIT License is one of many.", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert sorted(map(tuple, licenses.document_licenses(table).collect())) == [(0, "BSD-2-Clause"), (1, "BSD-3-Clause"), (2, "MIT")]
    assert licenses.document_licenses(documents).count() == 0


def test_chat_round_trip_and_rewritten_history(spark):
    # Made-up turns, some of which hold control strings.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\n", "<\\|x", "", None, "\x00", "[\\INST] a\\"]
    turns = [(1, n, "assistant" if n % 2 else "user", text) for n, text in enumerate(texts)] + [(2, None, None, None)]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    formatted = {r.conv_id: r for r in chat.format_conversations(table).collect()}
    own = formatted[1]
    assert [chat.unescape(own.formatted[turn.text_start:turn.text_end]) for turn in own.turns] == [text or "" for text in texts]
    assert own.turns[0].start == 0 and own.turns[-1].end == len(own.formatted)
    assert "[INST]" not in own.formatted and own.formatted.count("<|im_start|>") == len(texts)
    assert {r.conv_id: r.n_turns for r in chat.read_back(chat.format_conversations(table)).collect()} == {1: 7, 2: 1}
    # Roles are read from the output, so a template that writes none gives another digest.
    named = [(3, 0, "a\\n\n[INST]\\", "x"), (3, 1, "assistant", "y")]
    table = spark.createDataFrame(named, "conv_id bigint, turn bigint, role string, text string")
    silent = lambda own: "".join(f"{text};" for _, text in own)
    for template, roles in ((chat.marked_turns, [role for _, _, role, _ in named]), (silent, ["", ""])):
        whole = "".join(f"{role}\n{text}\n" for role, (*_, text) in zip(roles, named))
        row = chat.read_back(chat.format_conversations(table, template)).first()
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest() and row.loss_chars == 1
    last_only = lambda own: "".join(f"{role}:{text if n == len(own) - 1 else '...'};" for n, (role, text) in enumerate(own))
    assert chat.render([("user", "a"), ("assistant", "b")], last_only)[1]
