"""The geocoded report parses only replies to coordinates of its own lessons."""

from lessonscope.operators import geocoding
from lessonscope.plans import departments
from lessonscope.plans.parameters import DEFAULT_TYPES
from lessonscope.sources.dataset import Dataset


def test_other_replies_are_not_parsed(spark, sf001, monkeypatch):
    parsed = []
    whole = geocoding.coordinate_departments
    monkeypatch.setattr(geocoding, "coordinate_departments",
                        lambda replies: parsed.append(replies.count()) or whole(replies))
    departments.geocoded_report(Dataset(spark, sf001), DEFAULT_TYPES, "2020-05-01 00:00:00",
                                "2020-05-01 12:00:00").collect()
    assert parsed[0] < Dataset(spark, sf001).geocoder_replies.count()
