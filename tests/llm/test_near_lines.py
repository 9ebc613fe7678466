import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm import near_lines


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@given(st.text("ab", max_size=12), st.text("ab", max_size=12), st.integers(0, 4))
@settings(max_examples=500, deadline=None)
def test_edit_distance(a, b, limit):
    assert near_lines.edit_distance(a, b, limit) == min(plain_distance(a, b), limit + 1)


def edited(line, draw, edits):
    for _ in range(edits):
        at = draw.randrange(len(line))
        line = line[:at] + draw.choice(["", "x", line[at] + "é"]) + line[at + 1 :]
    return line


def made_up_lines():
    draw = random.Random(4)
    lines = []
    for _ in range(60):
        line = "".join(draw.choices("abcde fgh", k=draw.randint(22, 60))).strip() + "."
        lines += [line] + [edited(line, draw, n) for n in (1, 2, 2, 3)]
        lines.append(edited(lines[-2], draw, 2))  # a chain
    return lines


def test_every_link_is_found(spark, documents):
    lines = made_up_lines()
    draw = random.Random(5)
    rows = [(i, "\n".join(draw.sample(lines, 7))) for i in range(120)]
    present = sorted({line for _, t in rows for line in t.split("\n")})
    links = defaultdict(set)
    for i, a in enumerate(present):
        for b in present[i + 1 :]:
            if min(len(a), len(b)) >= near_lines.LEAST_CHARS and near_lines.edit_distance(a, b, 2) <= 2:
                links[a].add(b)
                links[b].add(a)
    assert len(links) > 100
    found = near_lines.label_lines(documents(rows)).collect()
    texts = {(i, n): line for i, t in rows for n, line in enumerate(t.split("\n"))}
    assert len(found) == len(texts)
    groups = defaultdict(list)
    for r in found:
        assert r.n_links == len(links[texts[r.doc_id, r.line_no]])
        groups[r.group_id].append(r)
    for members in groups.values():
        inside, todo = set(), [texts[members[0].doc_id, members[0].line_no]]
        while todo:
            line = todo.pop()
            if line not in inside:
                inside.add(line)
                todo += links[line]
        assert inside == {texts[r.doc_id, r.line_no] for r in members}
        assert [r for r in members if r.kept] == [min(members, key=lambda r: (r.doc_id, r.line_no))]


def test_odd_rows(spark, documents):
    long = "abc " * 40_000
    rows = [(1, None), (2, ""), (3, f"{long}x\n \nshort\nshort"), (4, long), (None, "short"), (4, long)]
    found = sorted((str(r.doc_id), r.line_no, r.n_links, r.kept) for r in near_lines.label_lines(documents(rows)).collect())
    assert found == [("3", 0, 1, True), ("3", 2, 0, True), ("3", 3, 0, False), ("4", 0, 1, False), ("4", 0, 1, False), ("None", 0, 0, False)]
    assert near_lines.label_lines(documents([])).count() == 0
