"""Phrases against a plain scan, and templates against set containment in every run of words."""

import re

from ordersmith.llm.licenses import PHRASES, TEMPLATES, scan

TEXTS = [
    None,
    "",
    "...",
    "under the MIT license",
    "Under the mit-license; UNDER, the, MIT, license!",
    "under the mit license under the mit license",
    "thunder the mit licenses",
    "cc by nc by nc cc by nc",
    "Licensed under CC BY-NC 4.0.\nApache License, Version 2.0",
    "é under the mit license é",
    "under the mit\nlicense",
    "This work, shared as is, is licensed under a Creative Commons Attribution 4.0 International License.",
    "permission granted free of charge",
    "redistribution and use\nin source and binary forms\nwith or without modification are permitted",
    "word " * 30_000 + "cc by nc",
    "The label released the record under an exclusive license; it was recorded mit Freunden in Berlin.",
    "license mit the under released",
    "the mit license\n" * 3_000 + "released",
]


def plain(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = {
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    }
    starts = [i for i, _ in places]
    base = {label for _, label in places}
    similar = set()
    for label, notice in TEMPLATES:
        tokens, size = set(notice.split()), -(-3 * len(notice.split()) // 2)
        if any(len(tokens & set(words[i : i + size])) >= 0.9 * len(tokens) - 1e-9 for i in range(len(words))):
            similar.add(label)
    return (
        len(words), len(places), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(base)), ",".join(sorted(base | similar)),
    )


def test_equals_plain_scan(documents):
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    rows = scan(documents(TEXTS)).collect()
    assert {r["id"]: tuple(r[c] for c in columns) for r in rows} == {i: plain(t) for i, t in enumerate(TEXTS)}
    assert all(0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["labels"]) for r in rows)


def test_wrapped_notices_are_found(documents):
    notices = {
        "mit": "Copyright (c) someone\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files",
        "bsd": " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that",
        "mpl-2": "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not",
        "gpl-3": "\n\n".join("This work is licensed under the GNU General Public License version 3".split()),
        "": "redistribution and use\n" + "other words between\n" * 40 + "in source and binary forms with or without modification are permitted",
    }
    rows = scan(documents([*notices.values()])).collect()
    assert {r["id"]: r["labels"] for r in rows} == dict(enumerate(notices))


def test_no_documents(documents):
    assert scan(documents([])).count() == 0
