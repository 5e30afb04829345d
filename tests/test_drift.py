"""Listing the fields and types inside parsed JSON."""

from __future__ import annotations

from roundlake.plans import drift


class CountedTypes(dict):
    lookups = 0

    def __getitem__(self, kind):
        self.lookups += 1
        return super().__getitem__(kind)


def test_items_of_one_shape_are_named_once(monkeypatch):
    types = CountedTypes(drift.JSON_TYPES)
    monkeypatch.setattr(drift, "JSON_TYPES", types)
    kills = [{"tick": i, "weapon": {"type": i}} for i in range(1000)] + [{"tick": "late", "weapon": None}]
    assert drift.field_types({"kills": kills}) == {
        ("kills", "array"), ("kills[]", "object"), ("kills[].tick", "number"), ("kills[].tick", "string"),
        ("kills[].weapon", "object"), ("kills[].weapon.type", "number"),
    }
    assert types.lookups < 20
