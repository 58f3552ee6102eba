"""An incremental warehouse for the hosts, listings and bookings of a rental marketplace."""

__version__ = "0.1.0"
