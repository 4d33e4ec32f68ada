"""Reports and jobs over the VM trace and the cluster trace."""
