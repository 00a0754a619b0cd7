"""Load failures carry a catalogue error code so that audit rows can classify them."""


class LoadError(RuntimeError):
    """A load step failed; ``code`` is an error-catalogue code such as ``'3.2'``."""

    def __init__(self, code: str, message: str):
        super().__init__(f"[{code}] {message}")
        self.code = code
        self.message = message
