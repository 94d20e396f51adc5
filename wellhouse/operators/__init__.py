"""DataFrame -> DataFrame transformations.  They do no I/O, read no clock
and never bring rows to the driver."""
