"""Generate root-cause analyses and appeal letters for denied and flagged claims using a pluggable text writer."""

from claimforge.tasks.writers import (
    AppealRequest,
    ChatWriter,
    Drafter,
    TextWriter,
    template_writer,
)

__all__ = ["AppealRequest", "ChatWriter", "Drafter", "TextWriter", "template_writer"]
