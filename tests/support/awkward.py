"""Small input tables covering edge cases: nulls, duplicates, ties, skewed keys and boundary values.

All users, names and malformed lines are synthetic test data.
"""

import datetime
import itertools
import random

LEXICON = {
    "lemmas": [
        ("gears", "gear"),
        ("hits", "hit"),
        ("runs", "running"),
        ("running", "run"),
        ("songs", "song"),
    ],
    "relations": [
        ("gear", "toothed_wheel", "hypernym"),
        ("gear", "toothed_wheel", "hypernym"),
        ("gear", "gear", "synonym"),
        ("run", "Foot_Race", "hypernym"),
        ("run", "race", "synonym"),
        ("race", "contest", "hypernym"),
        ("party", "get-together", "synonym"),
    ],
    "entities": [
        ("acme corp", "ORG"),
        ("acme corp", "GPE"),
        ("hot rod", "ORG"),
        ("paris", "GPE"),
        ("a wonderful morning", "WORK_OF_ART"),
        ("wonderful morning go", "PERSON"),
        ("silver lining orchestra", "ORG"),
        ("silver lining orchestra go", "ORG"),
    ],
    "word_pos": [
        ("hot", "ADJ"),
        ("hot", "ADJ"),
        ("hot", "VERB"),
        ("go", "VERB"),
        ("acme", "NOUN"),
    ],
    "stop_words": [("the",), ("the",), ("a",), ("my",)],
}

EDGE_CASE_NAMES = [
    *(
        "",
        " ",
        "nan",
        "NaN!",
        "nan ",
        "!!!",
        "🎵",
        "the mix",
        "The Gears Playlist!",
        "gears gears",
        "BAND A",
        "R&B",
    ),
    *(
        "Hip Hop",
        "the band",
        "Acme Corp 2",
        "Acme Corp party",
        "the acme corp 2 mix",
        "Hot Rod",
        "Paris",
        "Hits",
    ),
    *(
        "Canción",
        "Cancio\u0301n",
        "run\u00a0party",
        "party\trun ",
        "RUNS",
        "ΟΔΟΣ",
        "İstanbul",
        "𝒜cme_9",
        "夏の歌",
    ),
    *("a wonderful morning go", "silver lining orchestra go", "acme corp " * 60),
]


def _make_entries(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    """Generate playlist entries and the cluster labels of their playlist names.

    Cluster 0 has two popular tracks and two oversized baskets. Cluster 1 just meets the minimum user count,
    and cluster 2 is one user short.
    """
    entries = []
    labels = [("unlabelled", None), ("nobody's list", 7)]
    for cluster, n_users in enumerate((140, 50, 49)):
        names = [f"run {cluster} take {i}" for i in range(8)]
        labels += [(name, cluster) for name in names] * 2
        for user in range(n_users):
            tracks = {
                f"track {int(60 * rng.random() ** 2)}" for _ in range(rng.randint(1, 5))
            }
            tracks |= {f"own {user}", f"Öwn {user} "}
            tracks |= {
                track
                for track in ("hit", "other hit")
                if cluster == 0 and rng.random() < 0.6
            }
            entries += [
                (f"user {user}", "Band A", track, rng.choice(names))
                for track in sorted(tracks)
            ]
        entries += [
            ("short", None, "track 0", names[0]),
            ("short", None, "track 1", names[0]),
        ] * 2
        entries += [
            (None, "", "nobody's track", names[0]),
            ("user 1", "Band A", None, names[0]),
        ]
    for heavy_user, start in (("giant", 0), ("other giant", 40)):
        tracks = [f"own {i}" for i in range(start, start + 70)] + [
            "hit",
            "track 0",
            "track 1",
            "track 2",
        ]
        entries += [(heavy_user, "Band B", track, "run 0 take 0") for track in tracks]
    # Users in cluster 3 have no tracks in common, so they get no recommendations.
    entries += [
        (f"user {user}", "Band C", f"{user}/{n}", "loners")
        for user in range(50)
        for n in range(3)
    ]
    entries += [("user 0", "Band A", "track 0", "run 0 take 1")] * 700
    entries += [
        ("user 3", " ΟΔΟΣ", "track 3", name) for name in [*EDGE_CASE_NAMES, None]
    ] + [(None, None, None, None)]
    labels += [("loners", 3), ("", 4), ("🎵", -5)]
    rng.shuffle(entries)
    return entries, labels


def _make_export_lines(rng: random.Random) -> list[tuple]:
    lines = [
        '"user_id", "artistname", "trackname", "playlistname" ',
        "",
        "  ",
        '"',
        '"user 3"," ΟΔΟΣ","track 3"',
    ]
    lines += [
        '"user 0","Band A","track 0","run 0 take 1"',
        '"u1","Band A","The "Big" One","gym"',
        '"u1",,"x\\",""',
    ] * 3
    lines += [
        '"u2","Band B","Hello"," Again","trip"',
        '"u3","a\rb","c","d"',
        '"u4","long","' + 'a""' * 4000 + 'z","e"',
    ]
    lines = ['\ufeffu5,"a","b","c"', '"u5","a\nb","c","d"\n', *lines]
    lines += [
        "".join(rng.choices('""",,, aé\\🎵', k=rng.randint(1, 16))) for _ in range(600)
    ]
    start = datetime.datetime(2024, 3, 1, 23, 59, 59)
    return [
        (
            line_id,
            line_id % 5,
            start + datetime.timedelta(hours=rng.randint(0, 70)),
            line,
        )
        for line_id, line in enumerate(lines)
    ]


def _make_context_texts(rng: random.Random) -> list[tuple]:
    texts = []
    for i in range(150):
        topic = min(i % 6, 4)
        words = [f"topic{topic}_{rng.randrange(9)}" for _ in range(rng.randint(1, 6))]
        words += ["Common"] * (i % 3 == 0) + [f"topic{rng.randrange(5)}_0"] * (
            i % 4 == 0
        )
        texts.append((" ".join(words), topic if i % 7 else None))
    # Distinct texts with identical TF-IDF vectors make up a third of all rows.
    texts += [(f"common topic0_1 rare{i}", i % 2 or None) for i in range(80)]
    texts += [(f"île d'été x {'été ' * i}", 9) for i in range(6)]
    texts += [(None, 1), ("", 2), ("  ", None), ("unseen words", 3)]
    texts += [("topic1_1 topic2_2 alone", 77), ("topic3_3 z", -1)]
    texts += [
        ("topic4_4 topic4_5 twice", None),
        ("topic4_4 topic4_5 twice", 4),
        ("topic4_4 topic4_5 twice", 0),
    ]
    ids = rng.sample(range(-50, 5000), len(texts))
    return [(context_id, *text) for context_id, text in zip(ids, texts, strict=True)]


def _make_similarity_arcs(rng: random.Random) -> list[tuple]:
    """Generate six loosely connected communities, a hub, a long bidirectional chain and arcs to be filtered out."""
    arcs = {(7, 7): 1.0, (900, 901): 0.15, (901, 900): 0.9, (902, 903): 0.1}
    for community in range(6):
        for pair in itertools.permutations(
            range(12 * community, 12 * community + 12), 2
        ):
            if rng.random() < 0.6:
                arcs[pair] = rng.choice((0.15, 0.4, 0.4, 0.8, 1.0))
    arcs |= {(node, -1): 0.2 for node in range(72)}
    for node in range(5_000_000_000, 5_000_000_150):
        arcs |= {(node, node + 1): 0.5, (node + 1, node): 0.6}
    return [(*pair, similarity) for pair, similarity in arcs.items()]


def _make_stored_rules(rng: random.Random) -> list[tuple]:
    rules = [
        (0, ["hit", None, "hit"], ["never played", None], None, 0.5, float("inf")),
        (0, [], ["track 1"], 0.1, float("nan"), 2.0),
        (0, [None], ["track 1"], 0.1, 0.3, None),
        (0, ["track 0"], [], 0.2, 1.0, 2.0),
        (0, ["track 0", "other hit", "hit"], ["z", "track 9", "hit"], 0.02, 0.4, 3.0),
        (99, ["track 0"], ["track 1"], 0.3, 0.6, 1.0),
    ]
    for _ in range(40):
        tracks = [f"track {i}" for i in rng.sample(range(8), rng.randint(2, 3))]
        split_index = rng.randrange(1, len(tracks))
        rules.append(
            (
                0,
                tracks[:split_index],
                tracks[split_index:],
                rng.random(),
                rng.random(),
                5 * rng.random(),
            )
        )
    return [(1000 - i, *rule) for i, rule in enumerate(rules + rules[-5:])]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    entries, labels = _make_entries(rng)
    catalog = [("\u2003BAND A\u00a0", "Track 0\t")] * 3 + [
        (None, None),
        ("", None),
        (None, "a"),
        ("οδος", "track 3"),
    ]
    return {
        "playlist_entries": entries,
        "name_labels": labels,
        "export_lines": _make_export_lines(rng),
        "track_catalog": catalog,
        "context_texts": _make_context_texts(rng),
        "similarity_arcs": _make_similarity_arcs(rng),
        "stored_rules": _make_stored_rules(rng),
        **LEXICON,
    }
