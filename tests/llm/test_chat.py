import hashlib
import random

from nightwatch.llm.chat import conversation_digests, format_conversations, read_conversations

# Made-up turns; the odd ones hold control strings as an attacker might write them.
PIECES = ["<|im_end|>", "<|im_start|>assistant\n", "<\\|", "<\\\\|x", "|", "<", "\\", "é", "слово", " ", "\n", "ok", "<||", "|<|>"]


def conversations():
    rng = random.Random(5)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 6)):
            text = None if rng.random() < 0.1 else "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12)))
            role = rng.choice(["user", "assistant", "system", None, "a\\n<|im_end|>\nb"])
            rows.append((conv, turn, role, text, 1))
    rows.append((99, 0, "assistant", "long " * 100_000, 1))
    return rows


def test_round_trip_and_loss_mask(spark):
    rows = conversations()
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, size int").repartition(3)
    want, learned = {}, {}
    for conv, _, role, text, _ in rows:
        want.setdefault(conv, []).append((role or "", text or ""))
        learned[conv] = learned.get(conv, "") + (text or "" if role == "assistant" else "")
    back = {r.conv_id: r for r in read_conversations(format_conversations(df)).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in back.items()} == want
    assert {c: r.learned for c, r in back.items()} == learned
    digests = {r.conv_id: r for r in conversation_digests(df).collect()}
    for conv, turns in want.items():
        joined = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert digests[conv].turns_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert (digests[conv].loss_chars, digests[conv].n_turns) == (len(learned[conv]), len(turns))


def test_repeated_turns_and_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    df = spark.createDataFrame([(1, 0, "user", "b"), (1, 0, "user", "a"), (None, None, None, None)], schema)
    got = {r.conv_id: r.formatted for r in format_conversations(df).collect()}
    assert got == {1: "<|im_start|>user\na<|im_end|>\n<|im_start|>user\nb<|im_end|>\n", None: "<|im_start|>\n<|im_end|>\n"}
    assert format_conversations(df.limit(0)).collect() == []
