"""Declared schemas of the landed API records. Nested values the warehouse stores as text are
declared as strings, so the JSON reader keeps their JSON text."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 23 conformed call fields, in warehouse order.
CALL_FIELDS = [("id", L), ("direct_link", S), ("direction", S), ("status", S), ("missed_call_reason", S),
               ("started_at", L), ("answered_at", L), ("ended_at", L), ("duration", L), ("voicemail", S),
               ("recording", S), ("asset", S), ("raw_digits", S), ("user", S), ("contact", S), ("archived", B),
               ("assigned_to", S), ("tags", S), ("transferred_to", S), ("teams", S), ("cost", S), ("comments", S),
               ("number", S)]
CALL = struct(*CALL_FIELDS)

SURVEY = struct(("id", S), ("person", S), ("survey_type", S), ("score", I), ("comment", S), ("permalink", S),
                ("created_at", L), ("updated_at", L), ("person_properties", T.MapType(S, S)), ("notes", S),
                ("tags", S), ("additional_answers", S))
ADDITIONAL_ANSWERS = T.ArrayType(struct(("id", S), ("value", struct(("free_response", S), ("select_one", S))),
                                        ("question", struct(("id", S), ("type", S), ("text", S)))))

PERSON = struct(("id", S), ("name", S), ("email", S), ("created_at", L), ("last_sent_at", L),
                ("last_responded_at", L), ("next_survey_scheduled_at", L))

_who = [("id", L), ("type", S), ("first", S), ("last", S), ("email", S)]
CONVERSATION = struct(("id", L), ("mailboxId", L), ("createdBy", struct(*_who)),
                      ("closedByUser", struct(("type", S), ("first", S), ("last", S), ("email", S))),
                      ("customerWaitingSince", struct(("time", S))), ("number", L), ("preview", S),
                      ("primaryCustomer", struct(*_who)), ("source", struct(("type", S), ("via", S))),
                      ("state", S), ("status", S), ("subject", S), ("tags", S), ("type", S), ("userUpdatedAt", S))

MAILBOX = struct(("id", L), ("name", S), ("email", S), ("slug", S), ("createdAt", S))

CAMPAIGN = struct(("ab", B), ("analyticsPageType", S), ("created", L), ("fromName", S), ("name", S), ("id", L),
                  ("campaign", S), ("campaignName", S), ("allEmailCampaignIds", T.ArrayType(L)))

EMAIL_EVENT = struct(("created", L), ("id", S), ("recipient", S), ("type", S), ("emailCampaignId", L))

EXPORT_MANIFEST_ITEM = struct(("state", S), ("file_url", S), ("created_at", S))

# Feed -> (list field of the page, record schema).
FEEDS = {
    "calls": ("calls", CALL),
    "surveys": ("data", SURVEY),
    "people": ("data", PERSON),
    "conversations": ("data", CONVERSATION),
    "mailboxes": ("mailboxes", MAILBOX),
    "campaigns": ("objects", CAMPAIGN),
    "email_events": ("events", EMAIL_EVENT),
    "applicant_exports": ("timestamped_exports", EXPORT_MANIFEST_ITEM),
}
