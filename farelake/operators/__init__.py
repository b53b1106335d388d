"""DataFrame -> DataFrame transforms. They read and write nothing themselves."""
