import pytest

from earshot.errors import InputError
from earshot.plans.names import NameStages, enrich_entries, flag_contextual_names
from earshot.sources.lexicon import Lexicon
from earshot.sources.store import Store
from earshot.sources.tables import read_table
from tests.support.awkward import LEXICON
from tests.support.compare import assert_same_table
from tests.support.tables import simulate_incomplete_write

EXPECTED_PREPARED_NAMES = {
    "The Gears Playlist!": ("the gear playlist", True, "gear", "gear toothed wheel"),
    "BAND A": ("band a", False, "band", "band"),
    "my band": ("my band", True, "band", "band"),
    "Acme Corp 2": ("acme corp 2", False, "acme corp 2", None),
    "Acme Corp party": (
        "acme corp party",
        True,
        "acme corp party",
        "acme corp get-together party",
    ),
    "Hot Rod": ("hot rod", True, "hot rod", "hot rod"),
    "Paris": ("paris", True, "paris", "paris"),
    "Hip Hop": ("hip hop", False, "hip hop", None),
    "R&B": ("rb", True, "rb", "rb"),
    "Canción": ("canción", True, "canción", "canción"),
    "runs running hits": (
        "running run hit",
        True,
        "running run hit",
        "Foot Race hit race run running",
    ),
    "the mix": ("the mix", True, "", ""),
    "NaN!": ("", False, "", ""),
    None: ("", False, "", ""),
}


def test_prepared_names_match_expected_values(spark, tables):
    data_dir = tables(
        playlist_entries=[
            ("u", "Band A", "t", name) for name in EXPECTED_PREPARED_NAMES
        ],
        **LEXICON,
    )
    assert {
        row.playlistname: row[4:] for row in enrich_entries(spark, data_dir).collect()
    } == EXPECTED_PREPARED_NAMES


def test_interrupted_run_resumes_from_first_incomplete_stage(
    spark, awkward_dir, tmp_path
):
    store = Store(spark, tmp_path)
    NameStages.open(spark, awkward_dir, tmp_path).filtered()
    simulate_incomplete_write(store.path("names_filtered"))

    resumed_df = enrich_entries(spark, awkward_dir, tmp_path)
    assert [
        len(store.children(f"names_{stage}"))
        for stage in ("homogenized", "flagged", "filtered")
    ] == [1, 1, 2]
    assert_same_table(
        resumed_df.toArrow(), enrich_entries(spark, awkward_dir).toArrow()
    )


def test_missing_artist_column_raises_input_error(spark, empty_dir):
    entries = read_table(spark, empty_dir, "playlist_entries").drop("artistname")
    with pytest.raises(InputError, match="artistname"):
        NameStages(entries, Lexicon(spark, empty_dir), Store(spark))


def test_punctuated_artists_and_genres_match_only_when_normalized(
    spark, tables, tmp_path
):
    entries = [
        ("u", "The Glo-Worms", "t", name)
        for name in ("R&B!", "the gloworm", "Hip-Hop", "rock")
    ]
    data_dir = tables(playlist_entries=entries, lemmas=[("gloworms", "gloworm")])

    def get_known_names(**options) -> set[str]:
        flags = flag_contextual_names(spark, data_dir, tmp_path, **options)
        return {row.playlistname for row in flags.filter("reason = 'known'").collect()}

    assert (get_known_names(), get_known_names(spelled_alike=True)) == (
        {"rock"},
        {"rock", "R&B!", "the gloworm"},
    )
