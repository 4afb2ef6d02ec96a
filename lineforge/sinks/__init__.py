"""Writers: key/value text datasets and files written back at their own paths."""
