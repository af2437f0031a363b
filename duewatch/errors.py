"""Custom exceptions raised by the jobs."""


class InputError(ValueError):
    """Raised when an input is missing or invalid. The message identifies the input and the reason."""


class FitError(RuntimeError):
    """Raised when a model fails to converge, making its scores unreliable."""
