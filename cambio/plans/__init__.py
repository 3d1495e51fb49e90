"""Query plans: reports, masked views and the named queries over a folder."""
