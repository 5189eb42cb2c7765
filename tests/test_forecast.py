"""Next-page forecasts against a plain version and against the last page alone."""

import collections
import datetime as dt
import math
import os

import pytest

from shopwise.operators.forecast import next_page_forecast
from shopwise.plans import analytics
from shopwise.schemas import SHOP_TABLES
from shopwise.sources.tables import read_table


def paths(spark, data_dir):
    """(learned, asked): the pages of the distinct sessions up to and after the cut, by session id."""
    rows = {(r.session_id, r.start_time, tuple("unknown" if p.page_type is None else p.page_type for p in r.page_views))
            for r in read_table(spark, data_dir, "sessions").collect() if r.page_views}
    cut = max(r[1] for r in rows) - dt.timedelta(days=7)
    return [p for _, t, p in rows if t <= cut], {i: p for i, t, p in rows if t > cut}


def histories(pages):
    """Per step the page that came and its four histories, shortest first."""
    for n, came in enumerate((*pages, "exit")):
        a, b, c = (pages[n - k] if n >= k else "entry" for k in (1, 2, 3))
        yield came, [(a,), (a, n), (a, n, b), (a, n, b, c)]


def plain_forecast(learned, asked):
    names = sorted({p for s in [*learned, *asked.values()] for p in s} | {"exit"})
    seen = collections.defaultdict(collections.Counter)
    for s in learned:
        for came, known in histories(s):
            for h in known:
                seen[h][came] += 1
    for i, s in asked.items():
        for step, (came, known) in enumerate(histories(s), 1):
            chance = dict.fromkeys(names, 1 / len(names))
            for h in known:
                total = sum(seen[h].values())
                gain = sum(n * math.log(n / total / chance[p]) for p, n in seen[h].items())
                if total and gain > (len(names) - 1) / 2 * math.log(total):
                    chance = {p: (seen[h][p] + len(names) * q) / (total + len(names)) for p, q in chance.items()}
            for p, q in chance.items():
                yield (i, step, p), (q, p == came)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_equals_plain_version_and_beats_the_last_page(spark, data):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], data)
    learned, asked = paths(spark, data_dir)
    rows = analytics.next_page_forecast(spark, data_dir).collect()
    got = {(r.session_id, r.step, r.next_page): (r.probability, r.happened) for r in rows}
    want = dict(plain_forecast(learned, asked))
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert all(got[k][1] == want[k][1] and got[k][0] == pytest.approx(want[k][0], rel=1e-9) for k in want)
    if len(learned) < 2000:
        return
    follows, names = collections.defaultdict(collections.Counter), {k[2] for k in want}
    for s in learned:
        for came, known in histories(s):
            follows[known[0]][came] += 1
    guess = [-math.log((follows[known[0]][came] + 1) / (sum(follows[known[0]].values()) + len(names)))
             for s in asked.values() for came, known in histories(s)]
    loss = [-math.log(q) for q, happened in got.values() if happened]
    assert len(loss) == len(guess) and sum(loss) < 0.97 * sum(guess)


def test_no_sessions(spark):
    assert next_page_forecast(spark, spark.createDataFrame([], SHOP_TABLES["sessions"])).count() == 0
