"""Suggested repliers against plain Python scores and on made-up subjects."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np

from agora.operators import repliers
from tests.conftest import make_forum, seed_forum


def scored_plainly(users, questions, replies, n):
    words = {q: set(f"{title} {body or ''}".lower().split()) for q, title, body, _ in questions}
    askers = {q: user for q, _, _, user in questions}
    known, length = defaultdict(Counter), Counter()
    for q, user in {(q, user) for _, q, _, user, _ in replies if q in words and user in users and user != askers[q]}:
        known[user].update(words[q])
        length[user] += len(words[q])
    mean, found = sum(length.values()) / len(length), []
    for q in words.keys() - {r[1] for r in replies}:
        scores = Counter()
        for word in words[q]:
            holders = [user for user in known if word in known[user]]
            for user in holders:
                times = known[user][word]
                scores[user] += (math.log(1 + (len(length) - len(holders) + 0.5) / (len(holders) + 0.5))
                                 * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * length[user] / mean)))
        ranked = sorted((-round(score, 6), user) for user, score in scores.items() if user != askers[q])
        found += [(q, place, user, -score) for place, (score, user) in enumerate(ranked[:n], 1)]
    return sorted(found)


def made_up(seed: int = 3):
    """Twelve users who each answer one of three subjects, and questions of four words of a subject and two common ones."""
    pick = random.Random(seed)
    subjects = [[f"{name}{i}" for i in range(12)] for name in ("knife", "Stone", "cook")]
    questions = [(q, " ".join(pick.sample(subjects[q % 3], 4)), pick.choice([None, "how why", "when how"]), pick.randint(1, 14)) for q in range(90)]
    replies = [(i, q, None, pick.choice(range(1 + q % 3, 13, 3)), None) for i, q in enumerate(pick.choices(range(60), k=300))]
    replies += [(len(replies) + i, q, None, user, "lost") for i, (q, user) in enumerate([(1, 99), (999, 1)])]
    return [(i, "A", "B") for i in range(1, 13)], questions, replies


def test_scores_match_plain_python(spark):
    users, questions, replies = made_up()
    got = sorted(tuple(r) for r in repliers.suggest_repliers(make_forum(spark, users, questions, replies), 4).collect())
    want = scored_plainly({u[0] for u in users}, questions, replies, 4)
    assert [g[:3] for g in got] == [w[:3] for w in want] and np.allclose([g[3] for g in got], [w[3] for w in want], atol=2e-6)


def test_first_suggestions_know_the_subject(spark):
    users, questions, replies = made_up(8)
    first = repliers.suggest_repliers(make_forum(spark, users, questions, replies), 1, telling=3, experts=4).collect()
    assert len(first) >= 30 and all((r.user_id - 1) % 3 == r.question_id % 3 for r in first)


def test_forums_without_anything_to_learn_from(spark):
    assert repliers.suggest_repliers(make_forum(spark)).isEmpty()
    assert repliers.suggest_repliers(make_forum(spark, questions=[(1, "Why", None, 1)])).isEmpty()
    assert {r.question_id for r in repliers.suggest_repliers(seed_forum(spark)).collect()} == {11}


def test_votes_are_summed_up_where_the_questions_are(spark):
    """Each open question has hundreds of votes; none of them passes through a shuffle."""
    users, questions, replies = made_up()
    suggested = repliers.suggest_repliers(make_forum(spark, users, questions, replies), 4)
    suggested.collect()
    plan = suggested._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    after_choosing_words, chosen, _ = plan.partition("holders")
    joined = [line for line in after_choosing_words.splitlines() if "Exchange" in line and "BroadcastExchange" not in line]
    assert chosen and "votes" in after_choosing_words and not joined


def test_users_whose_answers_span_batches_are_counted_once(spark):
    """A user's rows may arrive in many batches; every number is that of a plain count."""
    pick = random.Random(5)
    answers = [(pick.choice([1, 1, 1, 2, 3, 4]), pick.sample("abcdefgh", pick.randint(1, 5))) for _ in range(200)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        read = spark.createDataFrame([(user, " ".join(words)) for user, words in answers], "user_id long, words string")
        found = repliers.best_holders(read, 100.0, 9).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    times = Counter((word, user) for user, words in answers for word in words)
    length, held = Counter(), Counter()
    for (word, user), n in times.items():
        length[user] += n
    want = {(word, user): n * 2.2 / (n + 1.2 * (0.25 + 0.75 * length[user] / 100)) for (word, user), n in times.items()}
    assert len(found) == len(want) and {(r.word, r.user_id): r.weight for r in found} == want
    for row in found:
        held[row.word] += row.held
    assert held == Counter(word for word, _ in times)
