"""Jobs that bind the operators to tables on disk, one function per report."""
