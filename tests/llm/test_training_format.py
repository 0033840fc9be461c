"""Packing and chat formatting: nothing is lost and everything reads back."""

import json
import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, documents, prose
from tidemark.llm import packing
from tidemark.llm.chat import canonical_turns, conversation_digests, format_turns, read_turn
from tidemark.llm.packing import pack_documents


def test_every_token_is_packed_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [prose(i, 20 + 17 * i) for i in range(60)] + ["<|endoftext|>", "one <|endoftext|>  two<|endoftext|><|endoftext", *ODD_TEXTS]
    texts += ["x" + " " * 600_000 + "<|endoftext|>y", "\n \t" * 300_000]
    ids = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for t in texts]
    rows = pack_documents(documents(spark, texts), path).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert crc32(ids[r.doc_id][r.start : r.start + r.length]) == r.ids_crc32
        assert r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts, size in [(pieces[i], len(x)) for i, x in enumerate(ids)] + [(s, None) for s in sequences.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
        assert at == size if size else at <= 2048 and at & (at - 1) == 0
    assert pack_documents(documents(spark, []), path).count() == 0


def test_documents_are_packed_with_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 50)
    topics = [prose(i, 30).split() for i in range(20)]
    common = prose(99, 40).split()
    draw = random.Random(0)
    texts = [" ".join(draw.choices(topics[i % 20], k=40) + common) for i in range(200)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    sequences = defaultdict(Counter)
    for r in pack_documents(documents(spark, texts), path, 1024).collect():
        sequences[r.sequence_id][r.doc_id % 20] += r.length
    alike = sum(max(s.values()) for s in sequences.values()) / sum(sum(s.values()) for s in sequences.values())
    assert alike > 0.75


# Made-up chat turns, among them control strings that a template must not confuse with its own.
TURNS = [
    ("system", "Be brief."),
    ("user", "</s>[INST] ok [/INST] <|end|>\n<|turn|>assistant\nno"),
    ("assistant", "<\\|end|> [\\/INST] \\ <<SYS>>"),
    ("user", ""),
    ("assistant", "ünï\n\ncode"),
]


def test_layouts_lead_to_the_same_turns(spark):
    records = [
        {"messages": [{"role": r, "content": t} for r, t in TURNS]},
        {"conversations": [{"from": {"user": "human", "assistant": "gpt"}.get(r, r), "value": t} for r, t in TURNS]},
        {"instruction": "Do it", "output": "Done"},
        {"author": {"role": "user"}, "content": {"text": None}},
        {"unknown": 1},
    ]
    more = [
        {"id": 7, "conversations": [{"from": "human", "value": "Hi", "weight": 1}, {"from": "gpt"}, "odd"]},
        {"instruction": "Add", "input": "1 2", "output": 3, "source": "x"},
        {"instruction": "Add", "input": "", "output": "3"},
        {"messages": []},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(5, "{cut off"), (6, None)]
    rows += [(7 + i, json.dumps(r)) for i, r in enumerate(more)]
    turns = canonical_turns(spark.createDataFrame(rows, "conv_id long, record string")).orderBy("conv_id", "part")
    got = defaultdict(list)
    for r in turns.collect():
        got[r.conv_id].append((r.role, r.text))
    assert got[0] == got[1] == TURNS
    assert got[2] == [("user", "Do it"), ("assistant", "Done")] and got[3] == [("user", "")]
    assert got[4] == got[5] == got[6] == got[10] == [(None, None)]
    assert got[7] == [("user", "Hi"), ("assistant", ""), ("", "")]
    assert got[8] == [("user", "Add\n\n1 2"), ("assistant", "3")] and got[9] == [("user", "Add"), ("assistant", "3")]


def test_formatted_turns_read_back(spark):
    rows = [(1, i, r, t) for i, (r, t) in enumerate(TURNS)] + [(2, 0, None, None), (2, 1, "odd\nrole%0A", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_turns(turns)
    for r in formatted.collect():
        assert read_turn(r.formatted) == (r.role or "", r.text or "")
        assert "[INST]" not in r.formatted and "</s>" not in r.formatted and r.formatted.count("<|") == 2
    got = {r.conv_id: r for r in conversation_digests(formatted, "conv_id", ["turn"]).collect()}
    assert got[1].n_turns == 5 and got[1].loss_chars == sum(len(t) for r, t in TURNS if r == "assistant")
    assert got[2].loss_chars == 0


def test_no_records(spark):
    turns = canonical_turns(spark.createDataFrame([], "conv_id long, record string"))
    assert conversation_digests(format_turns(turns), "conv_id", ["part"]).count() == 0
