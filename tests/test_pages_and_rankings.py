"""Pages of chosen keys, question search and expert scores, against plain Python versions."""

from __future__ import annotations

import math
import random
import unicodedata
from collections import Counter

import numpy as np
import pytest
import regex

from agora.operators import changes, experts, history, pages, search
from agora.sources import schemas as S
from agora.sources.forum import load_forum, read_changes
from tests.conftest import make_forum, rows, seed_forum


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_chosen_keys_reach_the_scans(spark, data_dir):
    forum = load_forum(spark, f"{data_dir}/sf0.001")
    text = plan(pages.question_page(forum, [1, 3]))
    for table, key in (("questions", "id"), ("replies", "question_id"), ("question_follows", "question_id"), ("question_likes", "question_id")):
        scans = [line for line in text.splitlines() if "FileScan" in line and f"/{table}.parquet" in line]
        assert scans and all(f"In({key}, [1,3])" in line for line in scans), table
    text = plan(pages.user_page(forum, [1, 2]))
    for table in ("questions", "replies", "question_follows", "question_likes"):
        scans = [line for line in text.splitlines() if "FileScan" in line and f"/{table}.parquet" in line]
        assert scans and all("PushedFilters: []" not in line and "In(" in line for line in scans), table


def test_pages_are_the_same_whatever_else_is_chosen(spark, monkeypatch):
    forum = seed_forum(spark)
    one = [tuple(r) for r in pages.question_page(forum, [10]).collect()]
    more = [tuple(r) for r in pages.question_page(forum, [12, 10, 10, 99]).filter("question_id = 10").collect()]
    assert Counter(one) == Counter(more) and Counter(r[1] for r in one) == {"question": 1, "reply": 3, "follower": 2, "liker": 4}
    alone = [tuple(r) for r in pages.user_page(forum, [1]).collect()]
    monkeypatch.setattr(pages, "MOST_PUSHED", 0)  # join instead of filters
    assert Counter(alone) == Counter(tuple(r) for r in pages.user_page(forum, [1, 3, 77]).filter("user_id = 1").collect())
    assert [r[4] for r in alone if r[1] == "user"] == [2.0]
    assert pages.user_page(forum, []).count() == pages.question_page(forum, []).count() == 0


def test_open_versions_are_the_changed_questions(spark, data_dir):
    forum, batch = load_forum(spark, f"{data_dir}/odd"), read_changes(spark, f"{data_dir}/odd", "questions")
    versions = history.row_history(forum.questions, batch, "questions")
    open_ones = versions.filter("valid_to is null").select(*S.QUESTIONS.names)
    after = changes.apply_changes(forum.questions, batch, "questions")
    assert open_ones.exceptAll(after).isEmpty() and after.exceptAll(open_ones).isEmpty()


def searched_plainly(questions, text, n):
    fold = lambda t: unicodedata.normalize("NFC", unicodedata.normalize("NFC", t).casefold())
    words = lambda t: regex.findall(r"[\p{L}\p{M}\p{Nd}]+", fold(t))
    found = {i: Counter(words(title or "") + words(body or "")) for i, title, body, _ in questions}
    mean = sum(map(Counter.total, found.values())) / len(found)
    scores = []
    for i, held in found.items():
        score = 0
        for word in set(words(text)):
            d, f = sum(word in other for other in found.values()), held[word]
            score += math.log(1 + (len(found) - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * held.total() / mean))
        if any(word in held for word in words(text)):
            scores.append((-round(score, 6), i))
    return [(place, i, -score) for place, (score, i) in enumerate(sorted(scores)[:n], 1)]


@pytest.mark.parametrize("text", ["slow JOIN on a large table", "CAFÉ σας 漢字", "", "nothingofthiskind"])
def test_search_matches_plain_scores(spark, text):
    pick = random.Random(4)
    words = ["slow", "Join", "on", "a", "large", "table", "Café", "café", "ΣΑΣ", "漢字", "x1", "—", "don't", "index"]
    questions = [(i, " ".join(pick.choices(words, k=3)), pick.choice([None, "", " ".join(pick.choices(words, k=pick.randint(1, 60)))]), 1) for i in range(300)]
    forum = make_forum(spark, questions=questions)
    got = [(r.position, r.id, r.score) for r in search.search_questions(forum.questions, text, 25).orderBy("position").collect()]
    want = searched_plainly(questions, text, 25)
    assert [g[:2] for g in got] == [w[:2] for w in want] and np.allclose([g[2] for g in got], [w[2] for w in want], atol=2e-6)
    assert search.search_questions(forum.questions.limit(0), text).count() == 0


def exact_scores(users, questions, replies):
    place = {u: i for i, u in enumerate(users)}
    votes = np.zeros((len(users), len(users)))
    askers = {q[0]: q[3] for q in questions}
    for _, q, _, b, _ in replies:
        a = askers.get(q)
        if a in place and b in place and a != b:
            votes[place[a], place[b]] += 1
    given = votes.sum(1, keepdims=True)
    passed = np.where(given > 0, votes / np.maximum(given, 1), 1 / len(users))
    scores = np.linalg.solve(np.eye(len(users)) - 0.85 * passed.T, np.full(len(users), 0.15 / len(users)))
    return {u: (int(votes[:, i].sum()), scores[i]) for u, i in place.items()}


def test_expert_scores_match_a_direct_solution(spark):
    pick = random.Random(6)
    users = [(i, "f", "l") for i in range(1, 80)]
    questions = [(i, "t", None, pick.randint(1, 40)) for i in range(1, 60)]
    replies = [(i, pick.randint(1, 62), None, min(pick.randint(1, 82), pick.randint(1, 82)), "b") for i in range(300)]
    got = experts.expert_ranking(make_forum(spark, users, questions, replies)).collect()
    want = exact_scores([u[0] for u in users], questions, replies)
    assert len(got) == len(want) and sum(r.score for r in got) == pytest.approx(1)
    for row in got:
        assert row.votes == want[row.user_id][0] and row.score == pytest.approx(want[row.user_id][1], rel=1e-3)


def test_expert_scores_of_two_who_answer_each_other_and_without_votes(spark):
    users, questions = [(1, "a", "b"), (2, "c", "d"), (3, "e", "f")], [(1, "t", None, 1), (2, "t", None, 2)]
    replies = [(1, 1, None, 2, "x"), (2, 2, None, 1, "y"), (3, 2, None, 2, "own")]
    want = exact_scores([1, 2, 3], questions, replies)
    got = {r.user_id: (r.votes, r.score) for r in experts.expert_ranking(make_forum(spark, users, questions, replies)).collect()}
    assert got == {u: (v, pytest.approx(s, rel=1e-3)) for u, (v, s) in want.items()}
    assert rows(experts.expert_ranking(make_forum(spark, users[:2]))) == [(1, 0, 0.5), (2, 0, 0.5)]


def test_expert_scores_take_few_steps_when_all_change_alike(spark, monkeypatch):
    written, materialize = [], experts.materialize
    monkeypatch.setattr(experts, "materialize", lambda df, purpose: written.append(purpose) or materialize(df, purpose))
    users, questions = [(i, "f", "l") for i in range(6)], [(i, "t", None, i) for i in range(6)]
    replies = [(i, i, None, (i + 1) % 6, "b") for i in range(6)]  # each is answered by the next
    got = rows(experts.expert_ranking(make_forum(spark, users, questions, replies)))
    assert got == [(i, 1, pytest.approx(1 / 6, rel=1e-3)) for i in range(6)]
    assert written.count("experts") <= 3
