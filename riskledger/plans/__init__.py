"""Jobs and loads composed from the operators, runnable entry points and their reference SQL."""
