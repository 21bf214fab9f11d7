"""Loading a folder of CSV files. All rows are made up for the tests."""

import os

from podium.plans import loads
from podium.schemas import FEEDS, SESSION
from podium.sources.landing_folder import LandingFolder

ROWS = {
    "event": 'Data Days,2023-01-05,2023-01-06,"1 Main St, Hall ""B""",,Austin,TX,78701,us\n',
    "session": 'Opening,2023-01-05,Ann Lee,,09:00,10:00,Data Days,09:00,10:00\n'
               '" Two\nlines",2023-01-05,Bo Ray,,11:00,12:00,Data Days,11:00,12:00\n',
    "inperson_attendee": "r1,Cy,Poe,cy@example.com,Analyst,TX,Opening\n",
    "virtual_attendee": "r2,Di,Fox,di@example.com,Analyst,TX,Opening,09:00,09:30\n",
    "polling_questions": "How was it?,1,r1,Good,Opening\n",
}


def _land(folder: str, batch: int, bad: str = "") -> None:
    place = os.path.join(folder, "p0", f"batch={batch:04}")
    os.makedirs(place)
    for feed in FEEDS:
        names = feed.columns[::-1] if feed.name == bad else feed.columns
        with open(os.path.join(place, f"{feed.name}.csv"), "w") as out:
            out.write(",".join(names) + "\n" + ROWS[feed.name])


def _counts(report) -> dict:
    return {(r.layer, r.table_name): r.row_count for r in report.collect()}


def test_folder_loads_once_and_refused_batches_not_at_all(spark, scratch):
    folder, warehouse = f"{scratch}/land ing", f"{scratch}/warehouse"
    _land(folder, 1)
    _land(folder, 2, bad="session")
    first = _counts(loads.load_landing_folder(spark, folder, warehouse))
    assert first["raw", "event"] == 1 and first["raw", "session"] == 2
    assert first["refined", "refined_registrant"] == 2
    assert first["trusted", "session_dim"] == 2
    assert _counts(loads.load_landing_folder(spark, folder, warehouse)) == first

    backlog = loads.IncrementalLoad(spark, LandingFolder(spark, folder), warehouse).backlog().collect()
    assert {(r.batch_id, r.waiting_rows) for r in backlog} == {(1, 0)}
    assert sum(r.processed_rows for r in backlog) == sum(n for (layer, _), n in first.items() if layer != "trusted")

    with open(f"{folder}/p0/batch=0001/event.csv", "a") as out:
        out.write(ROWS["event"].replace("Data Days", "More Days"))
    assert _counts(loads.load_landing_folder(spark, folder, warehouse))["trusted", "event_dim"] == 2


def test_fields_keep_blanks_quotes_and_line_breaks(spark, scratch):
    _land(scratch, 3)
    _land(scratch, 4)
    inputs = LandingFolder(spark, scratch, loaded=[4])
    assert {r.header_line for r in inputs.landing.collect()} == {",".join(f.columns) for f in FEEDS}
    titles = [r.session_title for r in inputs.feed(SESSION, [3]).collect()]
    assert sorted(titles) == [" Two\nlines", "Opening"]
    assert inputs.feed(FEEDS[0], [3]).first().addr_line_1 == '1 Main St, Hall "B"'
