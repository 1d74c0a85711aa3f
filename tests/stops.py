"""Fault injection helpers that fail a job immediately before or after it commits its output."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pytest

from newstide.sources.filesystem import FileSystemDirectory


@contextmanager
def _inject_commit_failure(
    folder_name: str, version: int, committed: bool
) -> Iterator[None]:
    """Inject a failure at commit ``version`` of the named table or output, and assert that the block raises it."""
    original_create_text = FileSystemDirectory.create_text

    def create_text_with_failure(
        directory: FileSystemDirectory, name: str, text: str
    ) -> None:
        is_target_commit = (
            directory.path.endswith(f"/{folder_name}/_commits")
            and name == f"{version:010d}.json"
        )
        if committed or not is_target_commit:
            original_create_text(directory, name, text)
        if is_target_commit:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(FileSystemDirectory, "create_text", create_text_with_failure)
        yield


fail_before_commit = partial(_inject_commit_failure, committed=False)
fail_after_commit = partial(_inject_commit_failure, committed=True)
