"""Reports on the warehouse tables: postings, demand, pay, employers, occupations and ROI."""
