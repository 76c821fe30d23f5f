"""DataFrame-to-DataFrame operators: validation, dedupe, activity, profiles, reports and checks.

None of them writes; the warehouse and loader in `landfall.plans` do. Callers chain them with
`DataFrame.transform`.
"""
