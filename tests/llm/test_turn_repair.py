"""Repairs of conversations against a search over all edits. All turns are made up for these tests."""

import hashlib
import heapq
import random
import re

from pulsebook.llm.turn_repair import repair, repair_conversations, transcript_hashes

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def cheapest(kinds: str) -> tuple[int, str]:
    """The first sound end in order of cost and edit letters."""
    paths = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(paths)
        if at == len(kinds) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles) or len(edits) > len(kinds) + 3:
            continue
        for new in "ua":
            heapq.heappush(paths, (cost + 5, edits + "I", at, roles + new))
        if at < len(kinds):
            role, fault = divmod(int(kinds[at], 16), 4)
            heapq.heappush(paths, (cost + 2, edits + "D", at + 1, roles))
            if fault < 2:
                for new in "ua":
                    heapq.heappush(paths, (cost + 1 + 5 * fault, edits + "R", at + 1, roles + new))
                if role < 3:
                    heapq.heappush(paths, (cost + 5 * fault, edits + "K", at + 1, roles + "sua"[role]))


def test_repairs_are_the_cheapest_and_first():
    rng = random.Random(3)
    for n in range(300):
        kinds = "".join(rng.choice("0123456789abcdef" if n % 2 else "048c59") for _ in range(rng.randint(0, 7)))
        assert repair(kinds) == cheapest(kinds), kinds


def test_plans_and_transcripts(spark):
    rows = [(1, 1, "user", "Hi there.", "x"), (1, 2, "assistant", "Hello.", None), (1, 2, "assistant", "Hello.", None),
            (1, 5, "assistant", "More.", None), (1, 6, "assistant", " \t", None),
            (2, None, None, None, None), (3, 0, "system", "Be kind.", None), (3, 1, "user", "Why", None), (None, 1, "user", "A.", None),
            (None, 2, "assistant", "B!", None)]
    table = spark.createDataFrame(rows, SCHEMA)
    plan, repaired = repair_conversations(table)
    found = {r.conversation: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in plan.collect()}
    assert found == {1: (2, 1, 1, 0, 3, 6, "KDDKD"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 1, 0, 4, "DD"), None: (0, 0, 0, 0, 0, 0, "KK")}
    turns = {(r.conversation, r.number): (r.role, r.text, r.edit) for r in repaired.collect()}
    assert turns == {(1, 0): ("user", "Hi there.", "K"), (1, 1): ("assistant", "More.", "K"), (None, 0): ("user", "A.", "K"),
                     (None, 1): ("assistant", "B!", "K")}
    assert {r.conversation: r.sha256 for r in transcript_hashes(repaired).collect()} == {
        1: hashlib.sha256(b"user:Hi there.\nassistant:More.").hexdigest(), None: hashlib.sha256(b"user:A.\nassistant:B!").hexdigest()}


def test_one_long_conversation_over_many_parts(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", None) for i in range(9000)]
    del rows[4001]
    plan, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(8))
    row = plan.first()
    assert (row.gaps, row.illegal, row.cost, len(row.audit)) == (1, 1, 2, 8999) and row.audit.count("D") == 1
    assert repaired.count() == 8998


def test_empty_table(spark):
    plan, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert plan.count() == repaired.count() == transcript_hashes(repaired).count() == 0
