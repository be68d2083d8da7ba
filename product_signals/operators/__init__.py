"""Generic DataFrame transformations, independent of any data source or job."""
