import os

import pytest

from lexiflow.plans import corpus
from lexiflow.sources import labelled_csv

# Made-up review files, with hidden and empty ones and some outside class folders.
FILES = {
    "pos/1_9.txt": "A moving film,\r\nwell acted", "pos/.2_8.txt.swp": "Moving", "pos/_3_7.txt": "", "neg/a+b 4%20_1.txt": "The worst films",
    "reposted/5_2.txt": "Dull", "neg/old/6_2.txt": "too deep", "notes.txt": "no class",
}


def _write(root, files):
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", newline="") as file:
            file.write(text)


def test_a_second_build_replaces_the_first(spark, scratch_dir):
    # A line break is deleted like any other non-letter. The folders above hold 'pos', which must not make every file positive.
    root, stop_list, output = f"{scratch_dir}/pos/train", f"{scratch_dir}/stop.txt", f"{scratch_dir}/out"
    _write(root, FILES)
    _write(scratch_dir, {"stop.txt": "a\nthe\n"})
    counts = corpus.build_corpus_from_folder(spark, root, stop_list, output)
    assert {r.class_dir: r.n_documents for r in counts.collect()} == {"pos": 3, "neg": 1, "reposted": 1}
    lines = lambda: sorted(r.line for r in labelled_csv.read_lines(spark, output).collect())
    assert lines() == ['"",1', '"dull",1', '"move filmwel act",1', '"move",1', '"worst film",0']
    os.makedirs(f"{scratch_dir}/second/neg")
    _write(f"{scratch_dir}/second", {"neg/1_1.txt": "Dull films"})
    corpus.build_corpus_from_folder(spark, f"{scratch_dir}/second", stop_list, output)
    assert lines() == ['"dull film",0']
    with pytest.raises(FileNotFoundError):
        corpus.build_corpus_from_folder(spark, f"{scratch_dir}/missing", stop_list, output)
